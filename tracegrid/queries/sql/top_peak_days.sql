WITH peaks AS (
    FROM (${gas_values})
    QUALIFY row_number() OVER (PARTITION BY site, gas, local_time::DATE ORDER BY value DESC, local_time) = 1
)
SELECT site, gas, year(local_time)::INTEGER AS year,
    (row_number() OVER (PARTITION BY site, gas, year(local_time) ORDER BY value DESC, local_time))::INTEGER AS place,
    local_time AS peak_time, value AS peak
FROM peaks
QUALIFY place <= 5
