SELECT CAST(CASE "column" WHEN 'carrier' THEN 0 WHEN 'dest' THEN k_carrier WHEN 'origin' THEN k_carrier + k_dest
                     ELSE k_carrier + k_dest + k_origin END + idx AS INTEGER) AS idx,
       concat("column", '_encoded_', value) AS name
FROM vocabulary, vocab_sizes
UNION ALL
SELECT CAST(k_carrier + k_dest + k_origin + k_dofw + i AS INTEGER),
       ['crsdephour', 'crselapsedtime', 'crsarrtime', 'crsdeptime', 'dist'][i + 1]
FROM vocab_sizes, range(5) t(i)
