WITH hours AS (SELECT site, state, utc_hour, co2 FROM (${utc_hourly_co2}) JOIN site_descriptions USING (site))
SELECT a.site AS site_a, b.site AS site_b, state, count(*) AS hours,
    avg(a.co2 - b.co2) AS mean_diff, sqrt(avg((a.co2 - b.co2) ** 2)) AS rms_diff,
    CASE WHEN count(DISTINCT a.co2) > 1 AND count(DISTINCT b.co2) > 1 THEN corr(a.co2, b.co2) END AS r
FROM hours AS a JOIN hours AS b USING (state, utc_hour)
WHERE a.site < b.site
GROUP BY a.site, b.site, state HAVING count(*) >= 3
