SELECT file, line_no, CAST(CAST(concat('0x', substr(md5(concat('fold36:', _id)), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
FROM downsample
