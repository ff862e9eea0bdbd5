SELECT photo_id, count(*) AS n_lines, count(DISTINCT created_dt) AS n_times,
       min(created_dt) AS first_time, max(created_dt) AS last_time
FROM times GROUP BY photo_id HAVING count(DISTINCT created_dt) >= 2
