WITH samples AS (FROM raw_samples)
SELECT site, gas, utc_time AS latest_time, value
FROM (SELECT *, unnest(['co', 'co2', 'ch4']) AS gas, unnest([co, co2_dry, ch4_dry]) AS value FROM (${masked_samples}))
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, gas ORDER BY utc_time DESC, source_file, line_no) = 1
