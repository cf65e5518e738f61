SELECT site, if(ends_with(file_name, '_L1.txt'), 'L1', 'L0') AS level, try_cast(line AS TIMESTAMP) AS last_time,
    0::BIGINT AS run_id
FROM published_lines
WHERE regexp_matches(file_name, '_record(_L1)?\.txt\z') AND line_no > 0 AND last_time IS NOT NULL
    AND regexp_full_match(line, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
