WITH p AS (SELECT photo_id, count(*) AS n_posts FROM posts GROUP BY photo_id),
     t AS (SELECT photo_id, count(*) AS n_times FROM times GROUP BY photo_id)
SELECT CAST(row_number() OVER (ORDER BY n_posts * n_times DESC, p.photo_id) AS INTEGER) AS rank,
       p.photo_id, n_posts, n_times, n_posts * n_times AS join_rows
FROM p JOIN t ON p.photo_id = t.photo_id
ORDER BY join_rows DESC, p.photo_id LIMIT 10
