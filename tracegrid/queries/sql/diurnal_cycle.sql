SELECT site, gas, strftime(local_time, '%Y-%m') AS month, hour(local_time)::INTEGER AS hour_of_day,
    count(*) AS minutes, count(DISTINCT local_time::DATE) AS days, avg(value) AS mean,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM (${gas_values})
GROUP BY ALL
