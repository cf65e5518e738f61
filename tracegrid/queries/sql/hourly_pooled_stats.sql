WITH passing AS (
    SELECT site, gas, local_time AS minute, date_trunc('hour', local_time) AS hour_start, mean, sd
    FROM (${minute_sample_stats}) WHERE passes
),
of_minutes AS (
    SELECT site, gas, hour_start, count(*) AS minutes, avg(mean) AS mean_of_means, avg(sd) AS mean_of_sds
    FROM passing GROUP BY ALL
),
of_samples AS (
    SELECT site, gas, hour_start, count(value) AS samples, avg(value) AS pooled_mean, stddev_samp(value) AS pooled_sd
    FROM (SELECT *, date_trunc('minute', local_time) AS minute FROM (${kept_readings}))
    JOIN passing USING (site, gas, minute)
    GROUP BY ALL
)
SELECT site, gas, hour_start, minutes, samples, pooled_mean, pooled_sd, mean_of_means, mean_of_sds
FROM of_minutes JOIN of_samples USING (site, gas, hour_start)
