SELECT CAST(row_number() OVER (ORDER BY file, line_no) AS INTEGER) AS rank, file, line_no, _id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist
FROM train ORDER BY file, line_no LIMIT 20
