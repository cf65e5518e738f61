WITH samples AS (FROM raw_samples)
SELECT site, min(local_time) AS oldest, max(local_time) AS youngest,
    l0_mark IS NOT NULL AS has_mark, coalesce(l0_mark, oldest) AS mark
FROM (${kept_samples}) LEFT JOIN (${marks}) USING (site)
WHERE local_time IS NOT NULL
GROUP BY site, l0_mark
