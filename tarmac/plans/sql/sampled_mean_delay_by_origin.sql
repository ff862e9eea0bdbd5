SELECT origin, count(*) AS n_sampled, avg(depdelay) AS mean_delay
FROM labelled
WHERE _id IS NOT NULL AND origin IS NOT NULL AND depdelay IS NOT NULL AND NOT isnan(depdelay) AND h36 < 429496729
GROUP BY origin
