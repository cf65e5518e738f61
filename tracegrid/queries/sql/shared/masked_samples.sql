-- The timed rows of the relation samples, without missing or stale readings.
SELECT * REPLACE (
    CASE WHEN species IN (1, 4) THEN co END AS co,
    CASE WHEN species IN (2, 3) THEN co2_dry END AS co2_dry,
    CASE WHEN species = 3 THEN ch4_dry END AS ch4_dry
)
FROM (${measured_samples})
WHERE utc_time IS NOT NULL
