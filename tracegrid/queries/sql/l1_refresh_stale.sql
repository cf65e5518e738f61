WITH rebuilt AS (SELECT *, strftime(local_time, '%Y-%m') AS month FROM (${l0_reprocess_months}) WHERE origin = 'new'),
held AS (
    SELECT * EXCLUDE (origin), true AS is_rebuilt FROM rebuilt
    UNION ALL BY NAME
    SELECT *, false AS is_rebuilt FROM (${stored_minutes}) ANTI JOIN rebuilt USING (site, month)
),
written AS (
    SELECT site, strftime(last_time, '%Y-%m') AS month,
        max(run_id) FILTER (level = 'L0') AS l0_run, max(run_id) FILTER (level = 'L1') AS l1_run
    FROM ledger GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN is_rebuilt OR l1_run IS NULL OR l0_run > l1_run THEN 'stale' WHEN month = '2023-03' THEN 'chosen'
    END AS origin
    FROM held LEFT JOIN written USING (site, month)
    WHERE origin IS NOT NULL
),
bucketed AS (
    SELECT * REPLACE (time_bucket(to_minutes(freq), local_time) AS local_time)
    FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS freq FROM judged)
),
means AS (
    SELECT site, freq, local_time, variable, avg(value) AS mean
    FROM (UNPIVOT bucketed ON COLUMNS('_avg|_sd|height') INTO NAME variable VALUE value)
    LEFT JOIN (SELECT freq, lower(variable) AS variable, min_count FROM thresholds) USING (freq, variable)
    GROUP BY site, freq, local_time, variable, min_count
    HAVING count(*) >= coalesce(min_count, 0)
),
grid AS (
    SELECT site, freq, origin, unnest(generate_series(min(local_time), max(local_time), to_minutes(freq))) AS local_time
    FROM bucketed GROUP BY site, freq, month, origin
)
SELECT site, freq, local_time,
    max(mean) FILTER (variable = 'co_avg') AS co_avg, max(mean) FILTER (variable = 'co_sd') AS co_sd,
    max(mean) FILTER (variable = 'co2_avg') AS co2_avg, max(mean) FILTER (variable = 'co2_sd') AS co2_sd,
    max(mean) FILTER (variable = 'ch4_avg') AS ch4_avg, max(mean) FILTER (variable = 'ch4_sd') AS ch4_sd,
    max(mean) FILTER (variable = 'height') AS height, origin
FROM grid LEFT JOIN means USING (site, freq, local_time)
GROUP BY site, freq, local_time, origin
UNION ALL BY NAME
SELECT * EXCLUDE (month), 'stored' AS origin
FROM (SELECT *, strftime(local_time, '%Y-%m') AS month FROM l1_stored) ANTI JOIN judged USING (site, month)
