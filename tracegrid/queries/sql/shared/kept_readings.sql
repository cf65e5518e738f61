-- One row per kept landed sample and gas; the value may be null.
WITH samples AS (FROM raw_samples)
SELECT site, utc_time, local_time,
    unnest(['co', 'co2', 'ch4']) AS gas, unnest([co, co2_dry, ch4_dry]) AS value, unnest([30, 30, 15]) AS needed
FROM (${kept_samples})
