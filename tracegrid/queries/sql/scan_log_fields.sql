WITH headed AS (
    SELECT *, first_value(fields) OVER in_file AS header
    FROM (${log_lines})
    WHERE line_no NOT IN (2, 3)
    WINDOW in_file AS (PARTITION BY path ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1
),
cells AS (
    SELECT path, line_no, generate_subscripts(header, 1)::INTEGER AS field_no, unnest(header) AS variable,
        unnest(fields) AS text
    FROM headed WHERE len(fields) <= len(header)
)
SELECT path, line_no, field_no, variable,
    CASE
        WHEN text IN ('NAN', 'NaN', 'nan', 'NA', 'N/A', 'null', 'NULL') THEN NULL
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND try_cast(text AS DOUBLE) IN (-9999, -99999) THEN NULL
        ELSE text
    END AS token
FROM cells
