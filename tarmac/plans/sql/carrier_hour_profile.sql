SELECT carrier, crsdephour, count(*) AS n_flights, CAST(sum(label) AS BIGINT) AS n_delayed,
       sum(label) / count(*) AS delay_rate
FROM labelled WHERE label IS NOT NULL GROUP BY carrier, crsdephour
