-- The lines after each log's header, with their time if it is a real one.
SELECT *,
    CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND stamp >= '0001' THEN try_cast(stamp AS TIMESTAMP) END AS utc_time
FROM (
    SELECT *, fields[list_position(header, 'DATE')] || ' ' || fields[list_position(header, 'TIME')] AS stamp
    FROM (${log_lines}) JOIN (${log_headers}) USING (path)
    WHERE line_no > header_no
)
