WITH high AS (
    SELECT site, local_time, co_avg,
        local_time <= lag(local_time) OVER (PARTITION BY site ORDER BY local_time) + INTERVAL 10 MINUTE AS goes_on
    FROM l0_minutes WHERE co_avg > 0.3
),
episodes AS (
    SELECT site, min(local_time) AS start_time, max(local_time) AS end_time, count(*) AS high_minutes,
        max(co_avg) AS peak_co, first(local_time ORDER BY co_avg DESC, local_time) AS peak_time
    FROM (
        SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY site ORDER BY local_time) AS episode
        FROM high
    )
    GROUP BY site, episode HAVING count(*) >= 15
)
SELECT episodes.*, avg(co2_avg) AS co2_mean, avg(ch4_avg) AS ch4_mean
FROM episodes JOIN l0_minutes USING (site)
WHERE local_time BETWEEN start_time AND end_time
GROUP BY ALL
