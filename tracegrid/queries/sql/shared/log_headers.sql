-- The header of every log that has one.
SELECT path, line_no AS header_no, fields AS header
FROM (${log_lines})
QUALIFY line_no = min(line_no) OVER (PARTITION BY path)
