SELECT 'dist' AS "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN NOT isnan(dist) THEN dist END AS v FROM train)
UNION ALL
SELECT 'crselapsedtime', count(v), avg(v), stddev_samp(v), min(v), max(v)
FROM (SELECT CASE WHEN NOT isnan(crselapsedtime) THEN crselapsedtime END AS v FROM train)
UNION ALL
SELECT 'depdelay', count(v), avg(v), stddev_samp(v), min(v), max(v)
FROM (SELECT CASE WHEN NOT isnan(depdelay) THEN depdelay END AS v FROM train)
UNION ALL
SELECT 'arrdelay', count(v), avg(v), stddev_samp(v), min(v), max(v)
FROM (SELECT CASE WHEN NOT isnan(arrdelay) THEN arrdelay END AS v FROM train)
