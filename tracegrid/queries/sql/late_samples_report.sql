WITH arrivals AS (
    SELECT site, utc_time + to_minutes((utc_offset * 60)::BIGINT) AS local_time, strftime(local_time, '%Y-%m') AS month,
        date_diff('microsecond', utc_time, min(arrived_at)) / 1e6 AS delay
    FROM raw_samples JOIN sites USING (site)
    WHERE utc_time IS NOT NULL
    GROUP BY site, utc_time, utc_offset
),
held AS (SELECT DISTINCT site, month, true AS is_held FROM (${stored_minutes}))
SELECT site, month, is_held IS NOT NULL AS month_stored, mark, count(*) AS samples,
    count(*) FILTER (is_held AND date_trunc('minute', local_time) < mark) AS dropped,
    count(*) FILTER (delay > 86400) AS over_a_day, max(delay) AS max_delay_seconds
FROM arrivals JOIN (${high_water_marks}) USING (site) LEFT JOIN held USING (site, month)
GROUP BY site, month, is_held, mark
