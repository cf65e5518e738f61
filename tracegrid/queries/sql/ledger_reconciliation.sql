SELECT site, mark, max(local_time) AS newest,
    CASE WHEN newest IS NULL THEN 'no_data' WHEN mark IS NULL THEN 'no_mark' WHEN mark < newest THEN 'behind'
        WHEN mark > newest THEN 'ahead' ELSE 'in_step' END AS status,
    count(local_time) FILTER (mark IS NULL OR local_time > mark) AS rows_after_mark
FROM l0_minutes
FULL JOIN (SELECT site, max(last_time) AS mark FROM ledger WHERE level = 'L0' GROUP BY site) USING (site)
GROUP BY site, mark
