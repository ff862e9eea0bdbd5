SELECT filter_name, count(*) AS n_posts, CAST(coalesce(sum(likes_value), 0) AS BIGINT) AS total_likes
FROM posts GROUP BY filter_name
