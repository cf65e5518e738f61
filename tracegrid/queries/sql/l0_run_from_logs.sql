WITH samples AS (${ingest_raw_logs})
SELECT site, month,
    month || '-' || upper(site) || '_L0_gei.dat' AS file_name,
    month || '-' || upper(site) || '_L0_gei_STAT.csv' AS report_name,
    count(*) AS minutes, min(local_time) AS first_time, max(local_time) AS last_time,
    count(co_avg) AS co_minutes, count(co2_avg) AS co2_minutes, count(ch4_avg) AS ch4_minutes,
    avg(round_even(co2_avg * 1e4, 0) / 1e4) AS co2_mean,
    greatest(l0_mark, max(newest) OVER (PARTITION BY site)) AS mark
FROM (${merged_months}) LEFT JOIN (${marks}) USING (site)
GROUP BY site, month, l0_mark, newest
