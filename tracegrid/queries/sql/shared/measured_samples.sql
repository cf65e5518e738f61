-- The relation samples, with null for every spelling of a missing reading.
SELECT * REPLACE (
    CASE WHEN isfinite(co) AND co NOT IN (-9999, -99999) THEN co END AS co,
    CASE WHEN isfinite(co2_dry) AND co2_dry NOT IN (-9999, -99999) THEN co2_dry END AS co2_dry,
    CASE WHEN isfinite(ch4_dry) AND ch4_dry NOT IN (-9999, -99999) THEN ch4_dry END AS ch4_dry,
    CASE WHEN isfinite(mpvposition) AND mpvposition NOT IN (-9999, -99999) THEN mpvposition END AS mpvposition,
    CASE WHEN isfinite(h2o) AND h2o NOT IN (-9999, -99999) THEN h2o END AS h2o
)
FROM samples
