WITH due AS (
    SELECT site, strftime(unnest(generate_series(
        date_trunc('month', coalesce(l1_mark, oldest)), date_trunc('month', l0_mark), INTERVAL 1 MONTH
    )), '%Y-%m') AS month
    FROM (${marks}) LEFT JOIN (SELECT site, min(local_time) AS oldest FROM l0_minutes GROUP BY site) USING (site)
)
SELECT site, month, count(local_time) AS stored_minutes
FROM due LEFT JOIN (${stored_minutes}) USING (site, month)
GROUP BY site, month
