SELECT site, file_name, line_no, local_time,
    max(value) FILTER (variable = 'CO_Avg') AS co_avg, max(value) FILTER (variable = 'CO_SD') AS co_sd,
    max(value) FILTER (variable = 'CO2_Avg') AS co2_avg, max(value) FILTER (variable = 'CO2_SD') AS co2_sd,
    max(value) FILTER (variable = 'CH4_Avg') AS ch4_avg, max(value) FILTER (variable = 'CH4_SD') AS ch4_sd,
    max(value) FILTER (variable = 'Height') AS height, max(value) FILTER (variable = 'MPVPosition') AS mpvposition,
    max(value) FILTER (variable = 'H2O') AS h2o
FROM (${published_cells})
GROUP BY ALL
