SELECT 'carrier' AS "column", CAST(count(DISTINCT carrier) + max(CASE WHEN carrier IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM downsample
UNION ALL SELECT 'origin', CAST(count(DISTINCT origin) + max(CASE WHEN origin IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM downsample
UNION ALL SELECT 'dest', CAST(count(DISTINCT dest) + max(CASE WHEN dest IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM downsample
UNION ALL SELECT 'dofW', CAST(count(DISTINCT dofW) + max(CASE WHEN dofW IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM downsample
