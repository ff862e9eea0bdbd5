WITH owned AS (SELECT DISTINCT user_id, photo_id FROM posts WHERE regexp_full_match(photo_id, '[0-9]+')),
totals AS (SELECT user_id, count(*) AS n FROM owned GROUP BY user_id),
pairs AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared
  FROM owned a JOIN owned b ON a.photo_id = b.photo_id AND a.user_id < b.user_id
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT user_a, user_b, n_shared, x.n AS n_photos_a, y.n AS n_photos_b
FROM pairs JOIN totals x ON x.user_id = user_a JOIN totals y ON y.user_id = user_b
