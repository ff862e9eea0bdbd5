WITH counted AS (
  SELECT crsdephour, origin, label FROM labelled WHERE origin IS NOT NULL AND label IS NOT NULL
),
busiest AS (SELECT origin AS hub FROM counted GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
per_hour AS (
  SELECT crsdephour, hub,
         count(*) FILTER (WHERE origin = hub) AS hub_flights, count(*) FILTER (WHERE origin = hub AND label = 1.0) AS hub_delayed,
         count(*) FILTER (WHERE origin <> hub) AS other_flights, count(*) FILTER (WHERE origin <> hub AND label = 1.0) AS other_delayed
  FROM counted, busiest GROUP BY crsdephour, hub
)
SELECT crsdephour, hub, hub_flights, hub_delayed, hub_delayed / nullif(hub_flights, 0) AS hub_rate,
       other_flights, other_delayed, other_delayed / nullif(other_flights, 0) AS other_rate
FROM per_hour
