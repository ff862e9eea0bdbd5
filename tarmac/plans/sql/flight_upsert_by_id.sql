SELECT _id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, file DESC, line_no DESC) AS rn
  FROM flights WHERE _id IS NOT NULL
) WHERE rn = 1
