-- The stored series with its local month.
SELECT site, strftime(local_time, '%Y-%m') AS month, * EXCLUDE (site) FROM l0_minutes
