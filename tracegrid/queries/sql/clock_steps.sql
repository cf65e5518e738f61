SELECT *, lag(utc_time) OVER (PARTITION BY site, source_file ORDER BY line_no) AS previous_time,
    date_diff('microsecond', utc_time, previous_time) / 1e6 AS seconds_back
FROM (SELECT DISTINCT site, source_file, line_no, utc_time FROM raw_samples WHERE utc_time IS NOT NULL)
QUALIFY utc_time < previous_time
