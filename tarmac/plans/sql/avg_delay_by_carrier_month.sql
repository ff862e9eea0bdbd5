SELECT carrier, strftime(flight_date, '%Y-%m') AS flight_month,
       count(CASE WHEN NOT isnan(depdelay) THEN depdelay END) AS n,
       avg(CASE WHEN NOT isnan(depdelay) THEN depdelay END) AS avg_delay
FROM labelled WHERE flight_date IS NOT NULL GROUP BY carrier, strftime(flight_date, '%Y-%m')
