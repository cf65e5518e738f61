-- The first masked sample of each site and time. local_time is null at unregistered sites.
SELECT *, utc_time + to_minutes((utc_offset * 60)::BIGINT) AS local_time
FROM (${masked_samples}) LEFT JOIN sites USING (site)
QUALIFY row_number() OVER (PARTITION BY site, utc_time ORDER BY source_file, line_no) = 1
