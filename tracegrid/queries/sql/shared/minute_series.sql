-- The dense, gated 1-minute series of the relation samples.
WITH enabled AS (
    SELECT site, list(variable) FILTER (stage = 'raw') AS raw, list(variable) FILTER (stage = 'L0') AS l0
    FROM site_variables GROUP BY site
),
listed AS (
    SELECT site, local_time, height, l0,
        CASE WHEN 'species' IN raw AND 'CO' IN raw THEN co END AS co,
        CASE WHEN 'species' IN raw AND 'CO2_dry' IN raw THEN co2_dry END AS co2,
        CASE WHEN 'species' IN raw AND 'CH4_dry' IN raw THEN ch4_dry END AS ch4,
        CASE WHEN 'MPVPosition' IN raw THEN mpvposition END AS valve,
        CASE WHEN 'H2O' IN raw THEN h2o END AS water
    FROM (${kept_samples}) LEFT JOIN enabled USING (site)
    WHERE local_time IS NOT NULL
),
means AS (
    SELECT site, date_trunc('minute', local_time) AS local_time,
        CASE WHEN 'CO_Avg' IN l0 AND count(co) >= 30 THEN avg(co) END AS co_avg,
        CASE WHEN 'CO_SD' IN l0 AND count(co) >= 30 THEN stddev_samp(co) END AS co_sd,
        -- Receipts round this mean, so it is added up in whole numbers: a tie must not depend on row order.
        CASE WHEN 'CO2_Avg' IN l0 AND count(co2) >= 30 THEN sum(round(co2 * 1e8)) / (count(co2) * 1e8) END AS co2_avg,
        CASE WHEN 'CO2_SD' IN l0 AND count(co2) >= 30 THEN stddev_samp(co2) END AS co2_sd,
        CASE WHEN 'CH4_Avg' IN l0 AND count(ch4) >= 15 THEN avg(ch4) END AS ch4_avg,
        CASE WHEN 'CH4_SD' IN l0 AND count(ch4) >= 15 THEN stddev_samp(ch4) END AS ch4_sd,
        CASE WHEN 'Height' IN l0 THEN any_value(height) END AS height,
        CASE WHEN 'MPVPosition' IN l0 THEN avg(valve) END AS mpvposition,
        CASE WHEN 'H2O' IN l0 THEN avg(water) END AS h2o
    FROM listed GROUP BY 1, 2, l0
),
grid AS (
    SELECT site,
        unnest(generate_series(date_trunc('month', min(local_time)), max(local_time), INTERVAL 1 MINUTE)) AS local_time
    FROM means GROUP BY site
)
SELECT * FROM grid LEFT JOIN means USING (site, local_time)
