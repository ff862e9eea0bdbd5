-- Photo landing lines split at every comma, fields by position (DuckDB).
post_parts AS (
  SELECT file, line_no, line, string_split(line, ',') AS p FROM post_lines
),
post_checked AS (
  SELECT *, CASE WHEN len(p) < 4 THEN 'too_few_fields' WHEN p[4] = '' THEN 'empty_likes' END AS reason
  FROM post_parts
),
posts AS (
  SELECT file, line_no, p[1] AS user_id, p[2] AS photo_id, p[3] AS filter_name, p[4] AS likes,
         CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS likes_value
  FROM post_checked WHERE reason IS NULL
),
time_parts AS (
  SELECT file, line_no, line, string_split(line, ',') AS p FROM photo_time_lines
),
time_checked AS (
  SELECT *, CASE WHEN len(p) < 2 THEN 'too_few_fields' WHEN p[2] = '' THEN 'empty_time' END AS reason
  FROM time_parts
),
times AS (
  SELECT file, line_no, p[1] AS photo_id, p[2] AS created_dt FROM time_checked WHERE reason IS NULL
)
