WITH samples AS (FROM raw_samples)
SELECT site, utc_time, count(DISTINCT (source_file, line_no)) AS line_count, count(DISTINCT source_file) AS file_count,
    min(source_file) AS kept_file, first(line_no ORDER BY source_file, line_no) AS kept_line,
    count(DISTINCT [species, co, co2_dry, ch4_dry]) > 1 AS conflicting
FROM (${measured_samples})
WHERE utc_time IS NOT NULL
GROUP BY site, utc_time HAVING line_count > 1
