WITH early_files AS (
    SELECT site, source_file FROM raw_samples GROUP BY site, source_file
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY min(arrived_at), source_file)
        <= ceil(count(*) OVER (PARTITION BY site) / 2)
),
first_run AS (
    WITH samples AS (FROM raw_samples SEMI JOIN early_files USING (site, source_file))
    FROM (${minute_series})
),
first_extent AS (SELECT site, min(local_time) AS stored_from, max(local_time) AS mark FROM first_run GROUP BY site),
second_run AS (
    SELECT * EXCLUDE (stored_from, mark) FROM (${l0_build_from_samples}) LEFT JOIN first_extent USING (site)
    WHERE mark IS NULL OR local_time >= mark OR local_time < stored_from
)
SELECT site, local_time, avg(COLUMNS('_avg|_sd|height|mpvposition|h2o')),
    CASE WHEN count(*) = 2 THEN 'both' ELSE min(run) END AS origin
FROM (SELECT *, 'first' AS run FROM first_run UNION ALL SELECT *, 'second' FROM second_run)
GROUP BY site, local_time
