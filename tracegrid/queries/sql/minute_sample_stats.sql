SELECT site, date_trunc('minute', local_time) AS local_time, gas, count(value) AS n, avg(value) AS mean,
    stddev_samp(value) AS sd, min(value) AS lowest, max(value) AS highest, count(value) >= needed AS passes
FROM (${kept_readings})
WHERE local_time IS NOT NULL
GROUP BY 1, 2, 3, needed
