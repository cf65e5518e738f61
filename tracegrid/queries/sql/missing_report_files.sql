WITH cells AS (
    SELECT *, local_time::DATE AS day FROM (${published_cells})
    WHERE variable NOT IN ('Time', 'CO_SD', 'CO2_SD', 'CH4_SD', 'Height')
),
days AS (
    SELECT site, file_name, variable, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM cells GROUP BY site, file_name, variable
)
SELECT site, left(file_name, -4) || '_STAT.csv' AS report_name, day, variable, 1440 - count(value) AS missing
FROM days LEFT JOIN cells USING (site, file_name, variable, day)
GROUP BY site, file_name, day, variable
