SELECT period, count(*) AS n_rows FROM flights WHERE period IN ('jan_feb', 'mar_apr') GROUP BY period
