WITH samples AS (FROM raw_samples)
SELECT * EXCLUDE (newest) FROM (${merged_months})
