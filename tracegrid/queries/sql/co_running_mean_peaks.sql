WITH valid AS (
    SELECT site, date_trunc('hour', local_time) AS hour_start, avg(co_avg) AS mean
    FROM l0_minutes GROUP BY ALL HAVING count(co_avg) >= 45
),
clock AS (
    SELECT site,
        unnest(generate_series(min(hour_start), max(hour_start) + INTERVAL 7 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM valid GROUP BY site
),
running AS (
    SELECT site, hour_start::DATE AS day, avg(mean) OVER eight_hours AS running_mean
    FROM clock LEFT JOIN valid USING (site, hour_start)
    WINDOW eight_hours AS (PARTITION BY site ORDER BY hour_start ROWS 7 PRECEDING)
    QUALIFY count(mean) OVER eight_hours >= 6
)
SELECT site, day, count(*) AS windows, max(running_mean) AS peak_mean FROM running GROUP BY ALL
