WITH sources AS (
    SELECT * RENAME (local_time AS source_time), min(local_time) OVER (PARTITION BY site) AS first_source
    FROM l0_minutes
    WHERE coalesce(co_avg, co_sd, co2_avg, co2_sd, ch4_avg, ch4_sd, height, mpvposition, h2o) IS NOT NULL
),
grids AS (
    SELECT site, date_trunc('month', min(local_time)) AS opens, max(local_time) AS closes FROM l0_minutes GROUP BY site
),
within_reach AS (
    SELECT *, source_time + to_minutes(step) AS local_time FROM (SELECT *, unnest(range(-5, 6)) AS step FROM sources)
),
candidates AS (
    SELECT near.*, unnest(['nearest', CASE WHEN step > 0 THEN 'ffill' ELSE 'bfill' END]) AS method
    FROM within_reach AS near JOIN grids USING (site)
    WHERE local_time BETWEEN opens AND closes
        AND NOT EXISTS (FROM sources WHERE sources.site = near.site AND sources.source_time = near.local_time)
)
SELECT site, method, local_time, source_time, local_time < first_source AS is_leading,
    COLUMNS('_avg|_sd|height|mpvposition|h2o')
FROM candidates
QUALIFY row_number() OVER (PARTITION BY site, method, local_time ORDER BY abs(step), source_time DESC) = 1
