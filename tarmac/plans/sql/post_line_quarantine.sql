SELECT file, line_no, reason, line FROM post_checked WHERE reason IS NOT NULL
