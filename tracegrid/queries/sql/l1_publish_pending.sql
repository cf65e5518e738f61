WITH recomputed AS (SELECT site, month FROM (${pending_months}) WHERE stored_minutes > 0)
SELECT * EXCLUDE (month), 'new' AS origin
FROM (SELECT *, strftime(local_time, '%Y-%m') AS month FROM (${l1_build})) SEMI JOIN recomputed USING (site, month)
UNION ALL BY NAME
SELECT * EXCLUDE (month), 'stored' AS origin
FROM (SELECT *, strftime(local_time, '%Y-%m') AS month FROM l1_stored) ANTI JOIN recomputed USING (site, month)
