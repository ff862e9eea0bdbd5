SELECT '_id' AS field, count(*) AS n_rows, count(*) FILTER (WHERE _id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'dofW' AS field, count(*) AS n_rows, count(*) FILTER (WHERE dofW IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'carrier' AS field, count(*) AS n_rows, count(*) FILTER (WHERE carrier IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'origin' AS field, count(*) AS n_rows, count(*) FILTER (WHERE origin IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'dest' AS field, count(*) AS n_rows, count(*) FILTER (WHERE dest IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'crsdephour' AS field, count(*) AS n_rows, count(*) FILTER (WHERE crsdephour IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'crsdeptime' AS field, count(*) AS n_rows, count(*) FILTER (WHERE crsdeptime IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(crsdeptime)) AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'depdelay' AS field, count(*) AS n_rows, count(*) FILTER (WHERE depdelay IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(depdelay)) AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'crsarrtime' AS field, count(*) AS n_rows, count(*) FILTER (WHERE crsarrtime IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(crsarrtime)) AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'arrdelay' AS field, count(*) AS n_rows, count(*) FILTER (WHERE arrdelay IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(arrdelay)) AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'crselapsedtime' AS field, count(*) AS n_rows, count(*) FILTER (WHERE crselapsedtime IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(crselapsedtime)) AS BIGINT) AS n_nan FROM flights
UNION ALL
SELECT 'dist' AS field, count(*) AS n_rows, count(*) FILTER (WHERE dist IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(dist)) AS BIGINT) AS n_nan FROM flights
