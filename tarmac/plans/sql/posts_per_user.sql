WITH g AS (
  SELECT user_id, count(*) AS n_posts, count(DISTINCT photo_id) AS n_photos FROM posts GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank, user_id, n_posts, n_photos
FROM g ORDER BY n_posts DESC, user_id LIMIT 20
