SELECT CASE WHEN regexp_full_match(substr(t.created_dt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(t.created_dt, 1, 10) AS DATE) END AS created_day,
       count(*) AS n_rows, CAST(coalesce(sum(p.likes_value), 0) AS BIGINT) AS total_likes
FROM posts p JOIN times t ON p.photo_id = t.photo_id
GROUP BY 1
