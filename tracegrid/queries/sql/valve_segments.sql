WITH samples AS (FROM raw_samples),
marked AS (
    SELECT *, mpvposition = lag(mpvposition) OVER onward
        AND utc_time <= lag(utc_time) OVER onward + INTERVAL 60 SECOND AS goes_on
    FROM (${kept_samples})
    WHERE mpvposition IS NOT NULL
    WINDOW onward AS (PARTITION BY site ORDER BY utc_time)
),
started AS (
    SELECT *, max(utc_time) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY site ORDER BY utc_time) AS start_time,
        CASE WHEN utc_time >= start_time + INTERVAL 30 SECOND THEN co2_dry END AS settled
    FROM marked
)
SELECT site, start_time, max(utc_time) AS end_time, mpvposition, count(*) AS samples,
    count(settled) AS settled_n, avg(settled) AS settled_co2
FROM started
GROUP BY site, start_time, mpvposition
