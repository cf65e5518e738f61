SELECT site, gas,
    lag(local_time) OVER (PARTITION BY site, gas ORDER BY local_time) + INTERVAL 1 MINUTE AS first_missing,
    local_time - INTERVAL 1 MINUTE AS last_missing, date_diff('minute', first_missing, local_time) AS minutes
FROM (${gas_values})
QUALIFY minutes >= 5
