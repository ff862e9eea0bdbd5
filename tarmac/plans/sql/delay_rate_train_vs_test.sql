WITH g AS (
  SELECT carrier, period, count(*) AS n_flights, CAST(sum(label) AS BIGINT) AS n_delayed
  FROM labelled WHERE label IS NOT NULL AND period IN ('jan_feb', 'mar_apr') GROUP BY carrier, period
)
SELECT carrier, period, n_flights, n_delayed, n_delayed / n_flights AS delay_rate,
       n_flights / sum(n_flights) OVER (PARTITION BY period) AS share
FROM g
