WITH g AS (
  SELECT origin, dest,
         count(*) FILTER (WHERE period = 'jan_feb') AS n_train,
         count(*) FILTER (WHERE period = 'mar_apr') AS n_test,
         count(*) FILTER (WHERE period = 'jan_feb' AND label = 1.0) AS d_train,
         count(*) FILTER (WHERE period = 'mar_apr' AND label = 1.0) AS d_test
  FROM labelled WHERE label IS NOT NULL AND period IN ('jan_feb', 'mar_apr')
  GROUP BY origin, dest
)
SELECT origin, dest, n_train, n_test, d_train / n_train AS rate_train, d_test / n_test AS rate_test,
       d_test / n_test - d_train / n_train AS rate_change
FROM g WHERE n_train > 0 AND n_test > 0
