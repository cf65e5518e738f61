-- Every low minute ends a stretch. A stretch has an alert from its first high minute on.
WITH stretches AS (
    SELECT site, local_time, co_avg,
        min(local_time) FILTER (co_avg < 0.25) OVER (PARTITION BY site ORDER BY local_time DESC) AS closed_at
    FROM l0_minutes WHERE co_avg IS NOT NULL
),
opened AS (
    SELECT *, min(local_time) FILTER (co_avg > 0.3) OVER (PARTITION BY site, closed_at) AS opened_at FROM stretches
)
SELECT site, opened_at, closed_at, count(*) AS minutes, max(co_avg) AS peak_co
FROM opened
WHERE local_time >= opened_at AND co_avg >= 0.25
GROUP BY ALL
