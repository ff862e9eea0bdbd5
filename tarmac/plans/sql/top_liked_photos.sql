WITH g AS (
  SELECT photo_id, CAST(coalesce(sum(likes_value), 0) AS BIGINT) AS total_likes, count(*) AS n_posts
  FROM posts GROUP BY photo_id
)
SELECT CAST(row_number() OVER (ORDER BY total_likes DESC, photo_id) AS INTEGER) AS rank, photo_id, total_likes, n_posts
FROM g ORDER BY total_likes DESC, photo_id LIMIT 10
