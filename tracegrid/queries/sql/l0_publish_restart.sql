WITH samples AS (FROM raw_samples)
SELECT site, month, newest AS last_time, l0_mark AS mark_before,
    greatest(l0_mark, max(newest) OVER (PARTITION BY site)) AS mark_after,
    count(*) AS minutes, count(*) FILTER (origin = 'both') AS merged_minutes,
    avg(round_even(co2_avg * 1e4, 0) / 1e4) FILTER (origin = 'both') AS merged_co2
FROM (${merged_months}) LEFT JOIN (${marks}) USING (site)
GROUP BY site, month, l0_mark, newest
