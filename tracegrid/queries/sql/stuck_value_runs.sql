WITH islands AS (
    SELECT *, local_time - to_minutes(row_number() OVER (PARTITION BY site, gas, value ORDER BY local_time)) AS island
    FROM (${gas_values})
)
SELECT site, gas, min(local_time) AS start_time, max(local_time) AS end_time, count(*) AS minutes, value
FROM islands
GROUP BY site, gas, value, island HAVING count(*) >= 10
