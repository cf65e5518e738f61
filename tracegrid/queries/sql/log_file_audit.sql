WITH classed AS (
    SELECT path, utc_time,
        CASE WHEN len(fields) > len(header) THEN 'long' WHEN utc_time IS NULL THEN 'bad_time'
            WHEN len(fields) < len(header) THEN 'short' ELSE 'full' END AS kind
    FROM (${log_data_lines})
)
SELECT path, site, coalesce(len(header), 0)::INTEGER AS header_fields,
    coalesce(list_has_all(header, ['DATE', 'TIME', 'species', 'CO', 'CO2_dry', 'CH4_dry']), false) AS has_required,
    count(*) FILTER (kind = 'long') AS long_lines, count(*) FILTER (kind = 'bad_time') AS bad_time_lines,
    count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'full') AS full_lines,
    min(utc_time) FILTER (kind IN ('short', 'full')) AS first_time,
    max(utc_time) FILTER (kind IN ('short', 'full')) AS last_time
FROM raw_logs LEFT JOIN (${log_headers}) USING (path) LEFT JOIN classed USING (path)
GROUP BY path, site, header
