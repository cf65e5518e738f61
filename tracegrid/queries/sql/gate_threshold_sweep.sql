WITH minutes AS (
    SELECT site, gas, count(value) AS n, avg(value) AS minute_mean
    FROM (${kept_readings}) GROUP BY site, gas, date_trunc('minute', utc_time)
)
SELECT site, gas, min_count, count(*) AS sampled_minutes, count(*) FILTER (n >= min_count) AS passing_minutes,
    avg(minute_mean) FILTER (n >= min_count) AS mean
FROM (SELECT *, unnest([1, 10, 15, 20, 25, 30, 35, 40]) AS min_count FROM minutes)
GROUP BY site, gas, min_count
