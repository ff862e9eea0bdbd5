WITH numbered AS (
  SELECT *, row(dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist) AS v, row_number() OVER w AS nth, lag(row(dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist)) OVER w AS before
  FROM flights WHERE _id IS NOT NULL WINDOW w AS (PARTITION BY _id ORDER BY received_at, file, line_no)
)
SELECT _id, CAST(row_number() OVER w AS INTEGER) AS version, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM numbered WHERE nth = 1 OR v IS DISTINCT FROM before
WINDOW w AS (PARTITION BY _id ORDER BY received_at, file, line_no)
