WITH cells AS (
    SELECT site, month, 1440 * day(last_day(min(local_time))) AS expected,
        count(co_avg) AS co_minutes, count(co2_avg) AS co2_minutes, count(ch4_avg) AS ch4_minutes,
        count(*) FILTER (co_avg IS NOT NULL AND co2_avg IS NOT NULL AND ch4_avg IS NOT NULL) AS complete_minutes
    FROM (${stored_minutes}) GROUP BY site, month
),
scoped AS (
    SELECT unnest(['site_month', 'site', 'month', 'network']) AS scope, unnest([site, site, '*', '*']) AS site,
        unnest([month, '*', month, '*']) AS month, * EXCLUDE (site, month)
    FROM cells
)
SELECT scope, site, month, sum(COLUMNS('expected|_minutes'))::BIGINT,
    sum(complete_minutes) / sum(expected) AS complete_share
FROM scoped
GROUP BY scope, site, month
