WITH cells AS (
  SELECT label, generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS v FROM assembled
), counts AS (
  SELECT slot, v, CAST(count(*) AS DOUBLE) AS c, sum(label) AS dl FROM cells GROUP BY slot, v
), stats AS (
  SELECT slot, v,
         sum(c) OVER (PARTITION BY slot) AS n, sum(dl) OVER (PARTITION BY slot) AS d,
         sum(c) OVER (PARTITION BY slot ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nl,
         sum(dl) OVER (PARTITION BY slot ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dl_
  FROM counts
), g AS (
  SELECT slot, v, n, d, nl, dl_, n - nl AS nr, d - dl_ AS dr FROM stats WHERE nl > 0 AND nl < n
), gains AS (
  SELECT slot, v, nl, nr,
    (1.0 - ((n - d) / n) * ((n - d) / n) - (d / n) * (d / n))
    - (nl / n) * (1.0 - ((nl - dl_) / nl) * ((nl - dl_) / nl) - (dl_ / nl) * (dl_ / nl))
    - (nr / n) * (1.0 - ((nr - dr) / nr) * ((nr - dr) / nr) - (dr / nr) * (dr / nr)) AS gain
  FROM g
), best AS (
  SELECT * FROM gains ORDER BY gain DESC, slot, v LIMIT 1
), names AS (
  SELECT CAST(CASE "column" WHEN 'carrier' THEN 0 WHEN 'dest' THEN k_carrier WHEN 'origin' THEN k_carrier + k_dest
                       ELSE k_carrier + k_dest + k_origin END + idx AS INTEGER) AS idx,
         concat("column", '_encoded_', value) AS name
  FROM vocabulary, vocab_sizes
  UNION ALL
  SELECT CAST(k_carrier + k_dest + k_origin + k_dofw + i AS INTEGER),
         ['crsdephour', 'crselapsedtime', 'crsarrtime', 'crsdeptime', 'dist'][i + 1]
  FROM vocab_sizes, range(5) t(i)
)
SELECT CAST(slot AS INTEGER) AS feature_idx, names.name AS feature_name, gain,
       CAST(nl AS BIGINT) AS n_left, CAST(nr AS BIGINT) AS n_right
FROM best LEFT JOIN names ON names.idx = best.slot
