SELECT file, line_no, CAST(carrier_drop AS DOUBLE[]) AS carrier_encoded, CAST(origin_drop AS DOUBLE[]) AS origin_encoded,
       CAST(dest_drop AS DOUBLE[]) AS dest_encoded, CAST(dofw_drop AS DOUBLE[]) AS dofW_encoded
FROM assembled
