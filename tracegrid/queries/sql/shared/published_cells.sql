-- One row per readable line of a published series file and distinct name in its header.
WITH series AS (
    SELECT site, file_name, line_no, string_split(line, ',') AS fields FROM published_lines
    WHERE contains(file_name, 'L0') AND NOT contains(file_name, 'STAT') AND ends_with(file_name, '.dat')
),
headed AS (
    SELECT *, fields[list_position(header, 'Time')] AS stamp, unnest(list_distinct(header)) AS variable
    FROM series JOIN (SELECT site, file_name, fields AS header FROM series WHERE line_no = 6) USING (site, file_name)
    WHERE line_no >= 8
)
SELECT site, file_name, line_no, try_cast(stamp AS TIMESTAMP) AS local_time, variable,
    fields[list_position(header, variable)] AS text,
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        THEN nullif(try_cast(text AS DOUBLE), -9999) END AS value
FROM headed
WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND stamp >= '0001' AND local_time IS NOT NULL
