SELECT flight_date, carrier, count(*) AS n_flights, CAST(sum(label) AS BIGINT) AS n_delayed
FROM labelled WHERE flight_date IS NOT NULL AND label IS NOT NULL GROUP BY flight_date, carrier
