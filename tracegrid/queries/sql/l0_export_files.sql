WITH cells AS (
    SELECT site, 'L0' AS folder, month || '-' || upper(site) || '_L0_gei.dat' AS file_name, local_time, name,
        round_even(reading * 1e4, 0) / 1e4 AS value
    FROM (${stored_minutes})
    UNPIVOT INCLUDE NULLS (
        reading FOR name IN (co_avg, co_sd, co2_avg, co2_sd, ch4_avg, ch4_sd, height, mpvposition, h2o)
    )
),
listed AS (
    FROM site_variables WHERE stage = 'L0'
        AND variable IN ('CO_Avg', 'CO_SD', 'CO2_Avg', 'CO2_SD', 'CH4_Avg', 'CH4_SD', 'Height', 'MPVPosition', 'H2O')
)
SELECT * EXCLUDE (folder) FROM (${export_lines})
