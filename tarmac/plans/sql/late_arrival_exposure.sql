WITH current_flights AS (
  SELECT * FROM labelled WHERE _id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, file DESC, line_no DESC) = 1
),
timed AS (
  SELECT *, CASE WHEN crsdeptime BETWEEN 0 AND 2359 AND crsdeptime = floor(crsdeptime) AND crsdeptime % 100 < 60
                 THEN flight_date + to_minutes(CAST(floor(crsdeptime / 100) * 60 + crsdeptime % 100 AS INTEGER)) END AS due_out,
         CASE WHEN crsarrtime BETWEEN 0 AND 2359 AND crsarrtime = floor(crsarrtime) AND crsarrtime % 100 < 60
              THEN flight_date + to_minutes(CAST(floor(crsarrtime / 100) * 60 + crsarrtime % 100 + CASE WHEN crsarrtime < crsdeptime THEN 1440 ELSE 0 END AS INTEGER)) END AS due_in
  FROM current_flights WHERE flight_date IS NOT NULL
)
SELECT d._id, d.origin, d.label, count(a._id) AS n_due,
       count(a._id) FILTER (WHERE a.arrdelay >= 40 AND NOT isnan(a.arrdelay)) AS n_late
FROM timed d LEFT JOIN timed a
  ON a.due_out IS NOT NULL AND a.dest = d.origin AND a.due_in BETWEEN d.due_out - INTERVAL 120 MINUTE AND d.due_out - INTERVAL 1 MINUTE
WHERE d.due_out IS NOT NULL AND d.origin IS NOT NULL AND d.label IS NOT NULL
GROUP BY d._id, d.origin, d.label
