-- The months that the relation samples touches, merged with the stored series, and their last new minute.
WITH fresh AS (SELECT strftime(local_time, '%Y-%m') AS month, * FROM (${minute_series})),
touched AS (SELECT site, month, max(local_time) AS newest FROM fresh GROUP BY ALL),
held AS (SELECT * FROM (${stored_minutes}) SEMI JOIN touched USING (site, month)),
resume AS (
    SELECT site, coalesce(l0_mark, min(local_time)) AS mark
    FROM (${kept_samples}) LEFT JOIN (${marks}) USING (site) GROUP BY site, l0_mark
),
taken AS (
    SELECT fresh.* FROM fresh JOIN resume USING (site)
    WHERE local_time >= mark OR NOT EXISTS (FROM held WHERE held.site = fresh.site AND held.month = fresh.month)
)
SELECT site, month, local_time, avg(COLUMNS('_avg|_sd|height|mpvposition|h2o')),
    CASE WHEN count(*) = 2 THEN 'both' ELSE min(side) END AS origin, newest
FROM (SELECT *, 'stored' AS side FROM held UNION ALL BY NAME SELECT *, 'new' AS side FROM taken)
JOIN touched USING (site, month)
GROUP BY site, month, local_time, newest
