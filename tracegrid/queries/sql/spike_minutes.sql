SELECT site, gas, local_time, value, median(value) OVER around AS window_median, mad(value) OVER around AS mad
FROM (${gas_values})
WINDOW around AS (
    PARTITION BY site, gas ORDER BY local_time
    RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 15 MINUTE FOLLOWING
)
QUALIFY count(*) OVER around >= 15 AND mad > 0 AND abs(value - window_median) > 5 * 1.4826 * mad
