WITH fresh AS (SELECT * EXCLUDE (mpvposition, h2o) FROM (${stored_minutes})),
held AS (
    FROM (SELECT * EXCLUDE (freq), strftime(local_time, '%Y-%m') AS month FROM l1_stored WHERE freq = 1)
    SEMI JOIN fresh USING (site, month)
),
taken AS (
    SELECT fresh.* FROM fresh LEFT JOIN (${marks}) USING (site)
    WHERE l1_mark IS NULL OR local_time >= l1_mark
        OR NOT EXISTS (FROM held WHERE held.site = fresh.site AND held.month = fresh.month)
)
SELECT *, rank() OVER (PARTITION BY site, month ORDER BY local_time) AS time_rank
FROM (SELECT *, 'new' AS origin FROM taken UNION ALL BY NAME SELECT *, 'stored' AS origin FROM held)
