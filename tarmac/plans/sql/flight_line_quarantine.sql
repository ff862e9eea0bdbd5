SELECT file, line_no, CASE WHEN not_json THEN 'not_json' ELSE 'bad_type' END AS reason, line
FROM flight_checked WHERE not_json OR bad_type
