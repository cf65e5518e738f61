WITH steps AS (
    SELECT site, utc_time::DATE AS day,
        date_diff('microsecond', lag(utc_time) OVER (PARTITION BY site ORDER BY utc_time), utc_time) / 1e6 AS step
    FROM (SELECT DISTINCT site, utc_time FROM raw_samples WHERE utc_time IS NOT NULL)
)
SELECT site, day, count(*) AS samples, median(step) AS median_step, max(step) AS max_step,
    count(*) FILTER (step > 60) AS pauses
FROM steps
GROUP BY site, day
