-- Each site's high-water marks.
SELECT site, max(last_time) FILTER (level = 'L0') AS l0_mark, max(last_time) FILTER (level = 'L1') AS l1_mark
FROM ledger GROUP BY site
