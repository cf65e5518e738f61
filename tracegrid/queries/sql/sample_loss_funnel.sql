WITH samples AS (FROM raw_samples),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site, utc_time ORDER BY source_file, line_no) AS copy_no
    FROM (${measured_samples})
),
readings AS (
    SELECT site, utc_time, copy_no, unnest(['co', 'co2', 'ch4']) AS gas, unnest([co, co2_dry, ch4_dry]) AS value,
        unnest([species IN (1, 4), species IN (2, 3), species = 3]) AS is_fresh, unnest([30, 30, 15]) AS needed
    FROM numbered
),
screened AS (
    SELECT *, CASE
        WHEN site NOT IN (SELECT site FROM sites) THEN 'unknown_site'
        WHEN utc_time IS NULL THEN 'no_time'
        WHEN copy_no > 1 THEN 'duplicates'
        WHEN is_fresh IS NOT TRUE THEN 'wrong_species'
        WHEN value IS NULL THEN 'missing_value'
    END AS loss
    FROM readings
),
classed AS (
    SELECT site, gas, coalesce(loss, CASE
        WHEN count(*) OVER (PARTITION BY site, gas, loss, date_trunc('minute', utc_time)) < needed THEN 'gated'
        ELSE 'used'
    END) AS kind
    FROM screened
)
SELECT site, gas, count(*) AS total,
    count(*) FILTER (kind = 'unknown_site') AS unknown_site, count(*) FILTER (kind = 'no_time') AS no_time,
    count(*) FILTER (kind = 'duplicates') AS duplicates, count(*) FILTER (kind = 'wrong_species') AS wrong_species,
    count(*) FILTER (kind = 'missing_value') AS missing_value, count(*) FILTER (kind = 'gated') AS gated,
    count(*) FILTER (kind = 'used') AS used
FROM classed
GROUP BY site, gas
