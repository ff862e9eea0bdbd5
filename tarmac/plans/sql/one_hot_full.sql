SELECT file, line_no, CAST(carrier_full AS DOUBLE[]) AS carrier_encoded, CAST(origin_full AS DOUBLE[]) AS origin_encoded,
       CAST(dest_full AS DOUBLE[]) AS dest_encoded, CAST(dofw_full AS DOUBLE[]) AS dofW_encoded
FROM assembled
