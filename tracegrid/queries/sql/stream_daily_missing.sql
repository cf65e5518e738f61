${daily_missing_counts}
