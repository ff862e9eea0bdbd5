SELECT CAST(date_diff('day', flight_date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS n_flights, CAST(sum(label) AS BIGINT) AS n_delayed, sum(label) / count(*) AS delay_rate
FROM labelled WHERE flight_date IS NOT NULL AND label IS NOT NULL
GROUP BY 1
