WITH samples AS (FROM raw_samples)
SELECT site, local_time, strftime(local_time, '%Y-%m') AS month,
    row_number() OVER (PARTITION BY site, month ORDER BY local_time) AS sample_no, co, co2_dry, ch4_dry, height
FROM (${kept_samples})
WHERE local_time IS NOT NULL
