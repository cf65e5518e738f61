WITH buckets AS (
    SELECT site, freq, time_bucket(to_minutes(freq), local_time) AS local_time, gas, upper(gas) || '_Avg' AS variable,
        count(*) AS minutes, avg(mean) AS mean
    FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS freq FROM (${minute_sample_stats}) WHERE passes)
    GROUP BY 1, 2, 3, 4
),
gated AS (
    SELECT * REPLACE (CASE WHEN minutes >= coalesce(min_count, 0) THEN mean END AS mean)
    FROM buckets LEFT JOIN thresholds USING (freq, variable)
)
SELECT site, freq, local_time,
    coalesce(max(minutes) FILTER (gas = 'co'), 0) AS co_minutes,
    coalesce(max(minutes) FILTER (gas = 'co2'), 0) AS co2_minutes,
    coalesce(max(minutes) FILTER (gas = 'ch4'), 0) AS ch4_minutes,
    max(mean) FILTER (gas = 'co') AS co_avg,
    max(mean) FILTER (gas = 'co2') AS co2_avg,
    max(mean) FILTER (gas = 'ch4') AS ch4_avg
FROM gated
GROUP BY site, freq, local_time
