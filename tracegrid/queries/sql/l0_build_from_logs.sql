WITH samples AS (${ingest_raw_logs})
FROM (${minute_series})
