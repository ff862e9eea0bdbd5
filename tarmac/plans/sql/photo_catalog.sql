WITH read_times AS (
  SELECT photo_id, coalesce(
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END,
    CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M') END,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d') END) AS time
  FROM (SELECT photo_id, trim(created_dt, ' ') AS t FROM times)
),
created AS (SELECT photo_id, min(time) AS created_at, count(DISTINCT time) AS n_times FROM read_times GROUP BY photo_id),
liked AS (SELECT photo_id, count(*) AS n_posts, sum(likes_value) AS likes FROM posts GROUP BY photo_id)
SELECT photo_id, created_at, coalesce(n_times, 0) AS n_times, coalesce(n_posts, 0) AS n_posts, CAST(coalesce(likes, 0) AS BIGINT) AS total_likes
FROM created FULL JOIN liked USING (photo_id) WHERE regexp_full_match(photo_id, '[0-9]+')
