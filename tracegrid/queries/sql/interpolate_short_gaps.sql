WITH gaps AS (
    SELECT *, lead(value) OVER onward AS next_value,
        date_diff('minute', local_time, lead(local_time) OVER onward) AS span
    FROM (${gas_values})
    WINDOW onward AS (PARTITION BY site, gas ORDER BY local_time)
    QUALIFY span BETWEEN 2 AND 6
)
SELECT site, gas, local_time + to_minutes(step) AS local_time, (span - 1)::INTEGER AS gap_minutes,
    value + (next_value - value) * step / span AS value
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
