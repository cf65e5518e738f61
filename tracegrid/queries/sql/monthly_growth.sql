WITH daily AS (SELECT site, gas, local_time::DATE AS day, avg(value) AS mean FROM (${gas_values}) GROUP BY ALL),
monthly AS (
    SELECT site, gas, date_trunc('month', day) AS opens, count(*) AS days, avg(mean) AS mean FROM daily GROUP BY ALL
)
SELECT site, gas, strftime(opens, '%Y-%m') AS month, days, mean,
    mean - month_before AS month_change, mean - year_before AS year_change
FROM monthly
LEFT JOIN (SELECT site, gas, opens + INTERVAL 1 MONTH AS opens, mean AS month_before FROM monthly)
    USING (site, gas, opens)
LEFT JOIN (SELECT site, gas, opens + INTERVAL 1 YEAR AS opens, mean AS year_before FROM monthly)
    USING (site, gas, opens)
