WITH days AS (
    SELECT site, unnest(generate_series(min(local_time)::DATE, max(local_time)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM (${stored_minutes}) GROUP BY site, month
)
SELECT site, day,
    1440 - count(co_avg) AS co_missing, 1440 - count(co2_avg) AS co2_missing, 1440 - count(ch4_avg) AS ch4_missing
FROM days LEFT JOIN (SELECT *, local_time::DATE AS day FROM l0_minutes) USING (site, day)
GROUP BY site, day
