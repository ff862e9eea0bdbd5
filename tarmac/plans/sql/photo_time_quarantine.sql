SELECT file, line_no, reason, line FROM time_checked WHERE reason IS NOT NULL
