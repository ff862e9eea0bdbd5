SELECT carrier, count(*) AS n, avg(depdelay) AS mean_dep, avg(arrdelay) AS mean_arr,
       avg(CASE WHEN arrdelay < depdelay THEN 1.0 ELSE 0.0 END) AS share_recovered
FROM labelled
WHERE depdelay IS NOT NULL AND NOT isnan(depdelay) AND arrdelay IS NOT NULL AND NOT isnan(arrdelay)
GROUP BY carrier
