SELECT origin, dest, count(*) AS n_flights FROM train GROUP BY origin, dest
