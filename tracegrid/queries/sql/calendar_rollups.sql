SELECT site, gas, period, date_trunc(period, local_time)::DATE AS period_start, count(*) AS minutes,
    avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS lowest, max(value) AS highest
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS period FROM (${gas_values}))
GROUP BY ALL
