WITH held AS (
    SELECT site, freq, local_time AS opens, avg(DISTINCT co2_avg) AS old_value, count(*) AS copies
    FROM l1_stored GROUP BY ALL
),
changes AS (
    SELECT held.site, freq, opens, copies, avg(co2_avg) - old_value AS change
    FROM held LEFT JOIN l0_minutes
        ON l0_minutes.site = held.site AND local_time >= opens AND local_time < opens + to_minutes(freq)
    GROUP BY held.site, freq, opens, copies, old_value
)
SELECT site, freq, strftime(opens, '%Y-%m') AS month, count(*) AS buckets, count(*) FILTER (copies > 1) AS repeated,
    count(change) AS compared, avg(change) AS mean_change, max(abs(change)) AS max_abs_change
FROM changes
GROUP BY ALL
