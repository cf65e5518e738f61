WITH cells AS (
    SELECT site, CASE WHEN freq = 60 THEN 'Hora' ELSE freq || 'min' END AS folder,
        strftime(local_time, '%Y-%m') || '-' || upper(site) || '_L1_gei.dat' AS file_name, local_time, name, value
    FROM (${l1_build})
    UNPIVOT INCLUDE NULLS (value FOR name IN (co_avg, co_sd, co2_avg, co2_sd, ch4_avg, ch4_sd, height))
),
listed AS (
    FROM site_variables
    WHERE stage = 'L1' AND variable IN ('CO_Avg', 'CO_SD', 'CO2_Avg', 'CO2_SD', 'CH4_Avg', 'CH4_SD', 'Height')
)
FROM (${export_lines})
