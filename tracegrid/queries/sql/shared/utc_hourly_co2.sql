-- The CO2 mean of each registered site and UTC hour with at least 30 values.
SELECT site, date_trunc('hour', local_time - to_minutes((utc_offset * 60)::BIGINT)) AS utc_hour,
    round(avg(co2_avg), 11) AS co2
FROM l0_minutes JOIN sites USING (site)
GROUP BY ALL HAVING count(co2_avg) >= 30
