WITH winners AS (
  SELECT f.*, c.js, json_keys(c.js) AS names
  FROM (SELECT * FROM flights WHERE _id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, file DESC, line_no DESC) = 1) f
  JOIN (SELECT DISTINCT file, line_no, js FROM flight_json) c USING (file, line_no)
),
members AS (
  SELECT *, trim(CASE WHEN list_contains(names, 'dofW') THEN json_extract_string(js, '$.dofW')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('dofW'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('dofW'))[1] || '"') END, ' ') AS r_dofW,
  trim(CASE WHEN list_contains(names, 'carrier') THEN json_extract_string(js, '$.carrier')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('carrier'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('carrier'))[1] || '"') END, ' ') AS r_carrier,
  trim(CASE WHEN list_contains(names, 'origin') THEN json_extract_string(js, '$.origin')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('origin'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('origin'))[1] || '"') END, ' ') AS r_origin,
  trim(CASE WHEN list_contains(names, 'dest') THEN json_extract_string(js, '$.dest')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('dest'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('dest'))[1] || '"') END, ' ') AS r_dest,
  trim(CASE WHEN list_contains(names, 'crsdephour') THEN json_extract_string(js, '$.crsdephour')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('crsdephour'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('crsdephour'))[1] || '"') END, ' ') AS r_crsdephour,
  trim(CASE WHEN list_contains(names, 'crsdeptime') THEN json_extract_string(js, '$.crsdeptime')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('crsdeptime'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('crsdeptime'))[1] || '"') END, ' ') AS r_crsdeptime,
  trim(CASE WHEN list_contains(names, 'depdelay') THEN json_extract_string(js, '$.depdelay')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('depdelay'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('depdelay'))[1] || '"') END, ' ') AS r_depdelay,
  trim(CASE WHEN list_contains(names, 'crsarrtime') THEN json_extract_string(js, '$.crsarrtime')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('crsarrtime'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('crsarrtime'))[1] || '"') END, ' ') AS r_crsarrtime,
  trim(CASE WHEN list_contains(names, 'arrdelay') THEN json_extract_string(js, '$.arrdelay')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('arrdelay'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('arrdelay'))[1] || '"') END, ' ') AS r_arrdelay,
  trim(CASE WHEN list_contains(names, 'crselapsedtime') THEN json_extract_string(js, '$.crselapsedtime')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('crselapsedtime'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('crselapsedtime'))[1] || '"') END, ' ') AS r_crselapsedtime,
  trim(CASE WHEN list_contains(names, 'dist') THEN json_extract_string(js, '$.dist')
       WHEN len(list_filter(names, lambda n: lower(n) = lower('dist'))) = 1
       THEN json_extract_string(js, '$."' || list_filter(names, lambda n: lower(n) = lower('dist'))[1] || '"') END, ' ') AS r_dist
  FROM winners
),
repaired AS (
  SELECT *, coalesce(dofW, CASE WHEN regexp_full_match(r_dofW, '-?[0-9]+') THEN TRY_CAST(r_dofW AS INTEGER) END, CAST(list_position(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'], lower(r_dofW)) AS INTEGER)) AS c_dofW,
  nullif(upper(trim(coalesce(carrier, r_carrier), ' ')), '') AS c_carrier,
  nullif(upper(trim(coalesce(origin, r_origin), ' ')), '') AS c_origin,
  nullif(upper(trim(coalesce(dest, r_dest), ' ')), '') AS c_dest,
  coalesce(crsdephour, CASE WHEN regexp_full_match(r_crsdephour, '-?[0-9]+') THEN TRY_CAST(r_crsdephour AS INTEGER) END) AS c_crsdephour,
  coalesce(CASE WHEN NOT isnan(crsdeptime) THEN crsdeptime END, CASE WHEN regexp_full_match(r_crsdeptime, '-?[0-9]+([.][0-9]*)?') THEN TRY_CAST(r_crsdeptime AS DOUBLE) END) AS c_crsdeptime,
  coalesce(CASE WHEN NOT isnan(depdelay) THEN depdelay END, CASE WHEN regexp_full_match(r_depdelay, '-?[0-9]+([.][0-9]*)?') THEN TRY_CAST(r_depdelay AS DOUBLE) END) AS c_depdelay,
  coalesce(CASE WHEN NOT isnan(crsarrtime) THEN crsarrtime END, CASE WHEN regexp_full_match(r_crsarrtime, '-?[0-9]+([.][0-9]*)?') THEN TRY_CAST(r_crsarrtime AS DOUBLE) END) AS c_crsarrtime,
  coalesce(CASE WHEN NOT isnan(arrdelay) THEN arrdelay END, CASE WHEN regexp_full_match(r_arrdelay, '-?[0-9]+([.][0-9]*)?') THEN TRY_CAST(r_arrdelay AS DOUBLE) END) AS c_arrdelay,
  coalesce(CASE WHEN NOT isnan(crselapsedtime) THEN crselapsedtime END, CASE WHEN regexp_full_match(r_crselapsedtime, '-?[0-9]+([.][0-9]*)?') THEN TRY_CAST(r_crselapsedtime AS DOUBLE) END) AS c_crselapsedtime,
  coalesce(CASE WHEN NOT isnan(dist) THEN dist END, CASE WHEN regexp_full_match(r_dist, '-?[0-9]+([.][0-9]*)?') THEN TRY_CAST(r_dist AS DOUBLE) END, CASE WHEN regexp_full_match(r_dist, '-?[0-9]+([.][0-9]*)? mi') THEN TRY_CAST(replace(r_dist, ' mi', '') AS DOUBLE) END) AS c_dist
  FROM members
)
SELECT _id, c_dofW AS dofW, c_carrier AS carrier, c_origin AS origin, c_dest AS dest, c_crsdephour AS crsdephour, c_crsdeptime AS crsdeptime, c_depdelay AS depdelay, c_crsarrtime AS crsarrtime, c_arrdelay AS arrdelay, c_crselapsedtime AS crselapsedtime, c_dist AS dist, received_at,
       CAST(CAST(dofW IS DISTINCT FROM c_dofW AS INTEGER) + CAST(carrier IS DISTINCT FROM c_carrier AS INTEGER) + CAST(origin IS DISTINCT FROM c_origin AS INTEGER) + CAST(dest IS DISTINCT FROM c_dest AS INTEGER) + CAST(crsdephour IS DISTINCT FROM c_crsdephour AS INTEGER) + CAST(crsdeptime IS DISTINCT FROM c_crsdeptime AS INTEGER) + CAST(depdelay IS DISTINCT FROM c_depdelay AS INTEGER) + CAST(crsarrtime IS DISTINCT FROM c_crsarrtime AS INTEGER) + CAST(arrdelay IS DISTINCT FROM c_arrdelay AS INTEGER) + CAST(crselapsedtime IS DISTINCT FROM c_crselapsedtime AS INTEGER) + CAST(dist IS DISTINCT FROM c_dist AS INTEGER) AS INTEGER) AS n_repaired
FROM repaired
