WITH hours AS (
    SELECT site, upper(gas) || '_Avg' AS variable,
        date_trunc('hour', local_time - to_minutes((utc_offset * 60)::BIGINT)) AS utc_hour,
        count(*) AS minutes, avg(value) AS mean, stddev_samp(value) AS sd
    FROM (${gas_values}) JOIN sites USING (site)
    GROUP BY ALL
)
SELECT site, variable, utc_hour, unit, minutes,
    CASE WHEN minutes >= coalesce(min_count, 0) THEN mean END AS mean,
    CASE WHEN minutes >= coalesce(min_count, 0) THEN sd END AS sd
FROM hours
JOIN (FROM site_variables WHERE stage = 'L0') USING (site, variable)
LEFT JOIN (FROM thresholds WHERE freq = 60) USING (variable)
