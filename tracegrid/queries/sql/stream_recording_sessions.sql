WITH times AS (
    SELECT site, utc_time, count(*) AS copies,
        utc_time <= lag(utc_time) OVER (PARTITION BY site ORDER BY utc_time) + INTERVAL 60 SECOND AS goes_on
    FROM raw_samples WHERE utc_time IS NOT NULL GROUP BY site, utc_time
)
SELECT site, min(utc_time) AS start_time, max(utc_time) AS end_time, sum(copies)::BIGINT AS sample_rows
FROM (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY site ORDER BY utc_time) AS session FROM times)
GROUP BY site, session
