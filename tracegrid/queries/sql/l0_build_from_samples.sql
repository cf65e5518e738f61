WITH samples AS (FROM raw_samples)
FROM (${minute_series})
