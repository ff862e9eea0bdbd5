WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, file DESC, line_no DESC) AS rn
    FROM flights WHERE _id IS NOT NULL
  ) WHERE rn = 1
)
SELECT carrier, count(*) AS n_flights, count(*) FILTER (WHERE depdelay >= 40 AND NOT isnan(depdelay)) AS n_delayed,
       avg(CASE WHEN NOT isnan(depdelay) THEN depdelay END) AS avg_delay
FROM cur GROUP BY carrier
