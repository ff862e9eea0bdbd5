WITH numbered AS (
  SELECT *, row(dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist) AS v, row_number() OVER w AS nth, lag(row(dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist)) OVER w AS before
  FROM flights WHERE _id IS NOT NULL WINDOW w AS (PARTITION BY _id ORDER BY received_at, file, line_no)
),
versions AS (
  SELECT _id, carrier, origin, dest, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
         CAST(CASE WHEN depdelay IS NULL OR isnan(depdelay) THEN NULL WHEN depdelay >= 40 THEN 1 ELSE 0 END AS DOUBLE) AS label,
         CASE WHEN regexp_full_match(split_part(_id, '_', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(split_part(_id, '_', 2) AS DATE) END AS flight_date
  FROM numbered WHERE nth = 1 OR v IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY _id ORDER BY received_at, file, line_no)
),
rows_now AS (SELECT * FROM versions WHERE valid_to IS NULL AND flight_date IS NOT NULL),
days AS (SELECT DISTINCT flight_date AS day FROM rows_now),
recent AS (
  SELECT day, v.* FROM days JOIN versions v ON v.flight_date BETWEEN day - 28 AND day - 1
  WHERE label IS NOT NULL AND valid_from <= CAST(day AS TIMESTAMP) AND (valid_to IS NULL OR valid_to > CAST(day AS TIMESTAMP))
),
by_carrier AS (SELECT day, carrier, count(*) AS n, sum(label) AS late FROM recent GROUP BY ALL),
by_origin AS (SELECT day, origin, count(*) AS n, sum(label) AS late FROM recent GROUP BY ALL),
by_route AS (SELECT day, origin, dest, count(*) AS n, sum(label) AS late FROM recent GROUP BY ALL)
SELECT _id, flight_date, label,
       coalesce(c.n, 0) AS carrier_flights, CAST(coalesce(c.late, 0) AS BIGINT) AS carrier_delayed,
       coalesce(o.n, 0) AS origin_flights, CAST(coalesce(o.late, 0) AS BIGINT) AS origin_delayed,
       coalesce(r.n, 0) AS route_flights, CAST(coalesce(r.late, 0) AS BIGINT) AS route_delayed
FROM rows_now f
LEFT JOIN by_carrier c ON c.day = f.flight_date AND c.carrier = f.carrier
LEFT JOIN by_origin o ON o.day = f.flight_date AND o.origin = f.origin
LEFT JOIN by_route r ON r.day = f.flight_date AND r.origin = f.origin AND r.dest = f.dest
