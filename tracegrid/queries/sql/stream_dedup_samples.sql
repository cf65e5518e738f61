WITH samples AS (FROM raw_samples)
SELECT site, utc_time, source_file, line_no, species, co, co2_dry, ch4_dry, mpvposition, h2o
FROM (${measured_samples})
WHERE utc_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, utc_time ORDER BY source_file, line_no) = 1
