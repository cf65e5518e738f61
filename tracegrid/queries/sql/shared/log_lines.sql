-- Every line of every log that has fields.
SELECT site, path, line_no, regexp_extract_all(line, '[^ \t\r]+') AS fields
FROM (
    SELECT site, path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (SELECT site, path, string_split(content, chr(10)) AS lines FROM raw_logs)
)
WHERE regexp_matches(line, '[^ \t\r]')
