WITH fits AS (
    SELECT site, gas, local_time::DATE AS day, count(*) AS pairs,
        count(DISTINCT value) > 1 AND count(DISTINCT co2_avg) > 1 AS varies,
        regr_slope(value, co2_avg) AS slope, regr_intercept(value, co2_avg) AS intercept, corr(value, co2_avg) AS r
    FROM (${gas_values}) JOIN l0_minutes USING (site, local_time)
    WHERE gas <> 'co2' AND co2_avg IS NOT NULL
    GROUP BY site, gas, day HAVING count(*) >= 60
)
SELECT site, gas, day, pairs, CASE WHEN varies THEN COLUMNS(['slope', 'intercept', 'r']) END AS "\0" FROM fits
