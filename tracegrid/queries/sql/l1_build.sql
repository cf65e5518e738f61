WITH bucketed AS (
    SELECT * REPLACE (time_bucket(to_minutes(freq), local_time) AS local_time)
    FROM (SELECT * EXCLUDE (mpvposition, h2o), unnest([1, 5, 10, 30, 60]) AS freq FROM (${stored_minutes}))
),
-- Means as fractions of whole numbers, in units of the last decimal kept.
fractions AS (
    SELECT site, freq, local_time, variable, places, count(*) AS minutes,
        sum(round(value * 1e10)::HUGEINT) AS total, count(*) * (10 ** (10 - places))::HUGEINT AS divisor
    FROM (UNPIVOT bucketed ON COLUMNS('_avg|_sd|height') INTO NAME variable VALUE value)
    JOIN (${column_precision}) USING (site, month, variable)
    GROUP BY site, freq, local_time, variable, places
),
means AS (
    SELECT site, freq, local_time, variable, abs(total) // divisor AS whole, 2 * (abs(total) % divisor) AS twice_rest,
        sign(total) * (whole + (twice_rest > divisor OR twice_rest = divisor AND whole % 2 = 1)::INTEGER)
            / 10 ** places AS mean
    FROM fractions
    LEFT JOIN (SELECT freq, lower(variable) AS variable, min_count FROM thresholds) USING (freq, variable)
    WHERE minutes >= coalesce(min_count, 0)
),
grid AS (
    SELECT site, freq, unnest(generate_series(min(local_time), max(local_time), to_minutes(freq))) AS local_time
    FROM bucketed GROUP BY site, freq, month
)
SELECT site, freq, local_time,
    max(mean) FILTER (variable = 'co_avg') AS co_avg, max(mean) FILTER (variable = 'co_sd') AS co_sd,
    max(mean) FILTER (variable = 'co2_avg') AS co2_avg, max(mean) FILTER (variable = 'co2_sd') AS co2_sd,
    max(mean) FILTER (variable = 'ch4_avg') AS ch4_avg, max(mean) FILTER (variable = 'ch4_sd') AS ch4_sd,
    max(mean) FILTER (variable = 'height') AS height
FROM grid LEFT JOIN means USING (site, freq, local_time)
GROUP BY site, freq, local_time
