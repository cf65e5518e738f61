SELECT *, quantile_cont(mean, 0.05) OVER around AS background, mean - background AS enhancement
FROM (${hourly_means})
WINDOW around AS (
    PARTITION BY site, gas ORDER BY hour_start RANGE BETWEEN INTERVAL 84 HOUR PRECEDING AND INTERVAL 84 HOUR FOLLOWING
)
