${ingest_raw_logs}
