WITH p AS (SELECT photo_id, count(*) AS n FROM posts GROUP BY photo_id),
     t AS (SELECT photo_id, count(*) AS n FROM times GROUP BY photo_id)
SELECT p.photo_id, 'posts_only' AS side, p.n AS n_lines FROM p WHERE p.photo_id NOT IN (SELECT photo_id FROM t)
UNION ALL
SELECT t.photo_id, 'times_only', t.n FROM t WHERE t.photo_id NOT IN (SELECT photo_id FROM p)
