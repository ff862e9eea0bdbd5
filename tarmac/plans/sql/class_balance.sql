WITH c AS (
  SELECT 'all' AS stage, label AS delayed, count(*) AS n FROM train GROUP BY label
  UNION ALL
  SELECT 'downsampled', label, count(*) FROM downsample GROUP BY label
)
SELECT stage, delayed, round_even(100.0 * n / sum(n) OVER (PARTITION BY stage), 2) AS pct FROM c
