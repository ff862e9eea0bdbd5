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
),
delayed AS (
  SELECT *, lag(due_out) OVER (PARTITION BY origin ORDER BY due_out) AS before
  FROM timed WHERE due_out IS NOT NULL AND origin IS NOT NULL AND label = 1.0
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR due_out >= before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END) OVER (PARTITION BY origin ORDER BY due_out) AS spell
  FROM delayed
)
SELECT origin, min(due_out) AS spell_start, max(due_out) AS spell_end, count(*) AS n_flights, avg(depdelay) AS avg_delay
FROM numbered GROUP BY origin, spell
