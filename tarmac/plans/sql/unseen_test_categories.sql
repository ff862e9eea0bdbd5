WITH eligible_test AS (
  SELECT * FROM test
  WHERE _id IS NOT NULL AND label IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND dofW IS NOT NULL AND crsdephour IS NOT NULL
    AND crselapsedtime IS NOT NULL AND NOT isnan(crselapsedtime) AND crsarrtime IS NOT NULL AND NOT isnan(crsarrtime)
    AND crsdeptime IS NOT NULL AND NOT isnan(crsdeptime) AND dist IS NOT NULL AND NOT isnan(dist)
), s AS (
  SELECT 'carrier' AS "column", carrier AS value FROM eligible_test
  UNION ALL SELECT 'origin', origin FROM eligible_test
  UNION ALL SELECT 'dest', dest FROM eligible_test
  UNION ALL SELECT 'dofW', CAST(dofW AS VARCHAR) FROM eligible_test
)
SELECT "column", value, count(*) AS n_rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM vocabulary v WHERE v."column" = s."column" AND v.value = s.value)
GROUP BY "column", value
