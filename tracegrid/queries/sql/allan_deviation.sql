WITH bins AS (
    SELECT site, gas, tau_seconds, time_bucket(to_seconds(tau_seconds), utc_time) AS bin, avg(value) AS mean
    FROM (SELECT *, unnest([5, 10, 30, 60, 300, 900]) AS tau_seconds FROM (${kept_readings}) WHERE value IS NOT NULL)
    GROUP BY ALL
)
SELECT site, gas, tau_seconds, count(*) AS pairs, sqrt(avg((b.mean - a.mean) ** 2) / 2) AS deviation
FROM (SELECT * REPLACE (bin + to_seconds(tau_seconds) AS bin) FROM bins) AS a
JOIN bins AS b USING (site, gas, tau_seconds, bin)
GROUP BY ALL HAVING count(*) >= 2
