WITH samples AS (FROM raw_samples)
SELECT site, date_trunc('minute', local_time) AS local_time, count(*) AS samples,
    CASE WHEN count(co) >= 30 THEN avg(co) END AS co_avg,
    CASE WHEN count(co) >= 30 THEN stddev_samp(co) END AS co_sd,
    CASE WHEN count(co2_dry) >= 30 THEN avg(co2_dry) END AS co2_avg,
    CASE WHEN count(co2_dry) >= 30 THEN stddev_samp(co2_dry) END AS co2_sd,
    CASE WHEN count(ch4_dry) >= 15 THEN avg(ch4_dry) END AS ch4_avg,
    CASE WHEN count(ch4_dry) >= 15 THEN stddev_samp(ch4_dry) END AS ch4_sd,
    any_value(height) AS height
FROM (${kept_samples})
WHERE local_time IS NOT NULL
GROUP BY 1, 2
