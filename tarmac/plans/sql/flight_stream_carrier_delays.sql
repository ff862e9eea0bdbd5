SELECT carrier, count(*) AS n_flights, CAST(sum(label) AS BIGINT) AS n_delayed
FROM labelled WHERE label IS NOT NULL GROUP BY carrier
