WITH l0_minutes AS (${l0_build_from_samples}),
fills AS (SELECT * EXCLUDE (method, is_leading) FROM (${fill_gaps_asof}) WHERE method = 'nearest')
FROM l0_minutes ANTI JOIN fills USING (site, local_time)
UNION ALL BY NAME
FROM fills
