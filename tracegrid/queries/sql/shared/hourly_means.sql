-- The mean of each local hour with at least 30 values.
SELECT site, gas, date_trunc('hour', local_time) AS hour_start, avg(value) AS mean
FROM (${gas_values})
GROUP BY ALL HAVING count(*) >= 30
