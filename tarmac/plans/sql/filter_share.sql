SELECT filter_name, count(*) AS n_posts,
       round_even(100.0 * count(*) / (SELECT count(*) FROM posts), 2) AS pct
FROM posts GROUP BY filter_name
