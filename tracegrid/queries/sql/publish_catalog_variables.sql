WITH extras AS (
    SELECT site, variable, unit FROM site_variables
    WHERE stage = 'raw'
        AND NOT regexp_full_match(variable, 'DATE|TIME|species|CO|CO2_dry|CH4_dry|Height|(CO|CO2|CH4)_(Avg|SD)')
),
listed AS (
    SELECT site, stage AS level, variable, unit FROM site_variables
    UNION ALL
    SELECT site, stage, variable, unit
    FROM (SELECT *, unnest(['L0', 'L1']) AS stage FROM extras) ANTI JOIN site_variables USING (site, stage, variable)
),
first_lines AS (
    SELECT site, header, fields, date_trunc('minute', utc_time + to_minutes((utc_offset * 60)::BIGINT)) AS local_time
    FROM (${log_data_lines}) JOIN sites USING (site)
    WHERE utc_time IS NOT NULL AND len(fields) <= len(header)
    QUALIFY row_number() OVER (PARTITION BY site, utc_time ORDER BY path, line_no) = 1
),
readings AS (
    SELECT site, local_time, variable, fields[list_position(header, variable)] AS text, try_cast(text AS DOUBLE) AS value
    FROM first_lines JOIN extras USING (site)
),
minute_values AS (
    SELECT site, local_time, variable, avg(value) AS value FROM readings
    WHERE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(value)
        AND value NOT IN (-9999, -99999)
    GROUP BY ALL
    UNION ALL
    FROM (
        SELECT site, local_time, co_avg AS "CO_Avg", co_sd AS "CO_SD", co2_avg AS "CO2_Avg", co2_sd AS "CO2_SD",
            ch4_avg AS "CH4_Avg", ch4_sd AS "CH4_SD", height AS "Height"
        FROM (${l0_build_from_logs})
    ) UNPIVOT (value FOR variable IN ("CO_Avg", "CO_SD", "CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "Height"))
),
both_levels AS (
    SELECT site, 'L0' AS level, 1 AS freq, local_time, variable, value FROM minute_values
    UNION ALL
    SELECT site, 'L1', freq, time_bucket(to_minutes(freq), local_time) AS bucket, variable, avg(value)
    FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS freq FROM minute_values) LEFT JOIN thresholds USING (freq, variable)
    GROUP BY site, freq, bucket, variable, min_count
    HAVING count(*) >= coalesce(min_count, 0)
)
SELECT site, level, freq, local_time, variable, unit, value FROM both_levels JOIN listed USING (site, level, variable)
