indexed AS (
  SELECT d.*,
    CAST(vc.idx AS DOUBLE) AS carrier_indexed, CAST(vo.idx AS DOUBLE) AS origin_indexed,
    CAST(vd.idx AS DOUBLE) AS dest_indexed, CAST(vw.idx AS DOUBLE) AS dofW_indexed
  FROM {rows} d
  JOIN vocabulary vc ON vc."column" = 'carrier' AND vc.value = d.carrier
  JOIN vocabulary vo ON vo."column" = 'origin' AND vo.value = d.origin
  JOIN vocabulary vd ON vd."column" = 'dest' AND vd.value = d.dest
  JOIN vocabulary vw ON vw."column" = 'dofW' AND vw.value = CAST(d.dofW AS VARCHAR)
),
encoded AS (
  SELECT i.*,
    list_transform(range(k_carrier), lambda x: CASE WHEN x = carrier_indexed THEN 1.0 ELSE 0.0 END) AS carrier_full,
    list_transform(range(k_origin), lambda x: CASE WHEN x = origin_indexed THEN 1.0 ELSE 0.0 END) AS origin_full,
    list_transform(range(k_dest), lambda x: CASE WHEN x = dest_indexed THEN 1.0 ELSE 0.0 END) AS dest_full,
    list_transform(range(k_dofw), lambda x: CASE WHEN x = dofW_indexed THEN 1.0 ELSE 0.0 END) AS dofw_full,
    list_transform(range(k_carrier - 1), lambda x: CASE WHEN x = carrier_indexed THEN 1.0 ELSE 0.0 END) AS carrier_drop,
    list_transform(range(k_origin - 1), lambda x: CASE WHEN x = origin_indexed THEN 1.0 ELSE 0.0 END) AS origin_drop,
    list_transform(range(k_dest - 1), lambda x: CASE WHEN x = dest_indexed THEN 1.0 ELSE 0.0 END) AS dest_drop,
    list_transform(range(k_dofw - 1), lambda x: CASE WHEN x = dofW_indexed THEN 1.0 ELSE 0.0 END) AS dofw_drop
  FROM indexed i, vocab_sizes
),
assembled AS (
  SELECT e.*, CAST(list_concat(carrier_full, dest_full, origin_full, dofw_full,
      [CAST(crsdephour AS DOUBLE), crselapsedtime, crsarrtime, crsdeptime, dist]) AS DOUBLE[]) AS features
  FROM encoded e
)
