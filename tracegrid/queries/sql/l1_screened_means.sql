WITH flags AS (
    SELECT site, local_time, gas FROM (${spike_minutes})
    UNION
    SELECT site, unnest(generate_series(start_time, end_time, INTERVAL 1 MINUTE)), gas FROM (${stuck_value_runs})
),
screened AS (
    SELECT * EXCLUDE (gases) REPLACE (
        if('co' IN gases, NULL, co_avg) AS co_avg, if('co' IN gases, NULL, co_sd) AS co_sd,
        if('co2' IN gases, NULL, co2_avg) AS co2_avg, if('co2' IN gases, NULL, co2_sd) AS co2_sd,
        if('ch4' IN gases, NULL, ch4_avg) AS ch4_avg, if('ch4' IN gases, NULL, ch4_sd) AS ch4_sd
    )
    FROM l0_minutes
    LEFT JOIN (SELECT site, local_time, list(gas) AS gases FROM flags GROUP BY ALL) USING (site, local_time)
)
FROM (WITH l0_minutes AS (FROM screened) FROM (${l1_build}))
