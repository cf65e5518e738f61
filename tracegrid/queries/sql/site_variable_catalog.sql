WITH present AS (SELECT site, unnest(header) AS variable FROM raw_logs JOIN (${log_headers}) USING (path)),
entries AS (
    SELECT DISTINCT site, 1 AS part, 0 AS ordinal, 'DATE' AS variable, 'yyyy-mm-dd' AS unit FROM raw_logs
    UNION ALL
    SELECT DISTINCT site, 2, 0, 'TIME', 'HH:MM:SS' FROM raw_logs
    UNION ALL
    SELECT site, 3, ordinal, variable, unit FROM site_variables SEMI JOIN present USING (site, variable)
    WHERE stage = 'raw' AND variable NOT IN ('DATE', 'TIME')
)
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY part, ordinal, variable))::INTEGER AS column_no,
    variable, unit
FROM entries
