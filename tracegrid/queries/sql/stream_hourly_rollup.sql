WITH gates AS (SELECT variable, min_count FROM thresholds WHERE freq = 60)
SELECT site, date_trunc('hour', local_time) AS hour_start, count(*) AS minutes,
    if(count(co_avg) < (SELECT min_count FROM gates WHERE variable = 'CO_Avg'), NULL, avg(co_avg)) AS co_avg,
    if(count(co_sd) < (SELECT min_count FROM gates WHERE variable = 'CO_SD'), NULL, avg(co_sd)) AS co_sd,
    if(count(co2_avg) < (SELECT min_count FROM gates WHERE variable = 'CO2_Avg'), NULL, avg(co2_avg)) AS co2_avg,
    if(count(co2_sd) < (SELECT min_count FROM gates WHERE variable = 'CO2_SD'), NULL, avg(co2_sd)) AS co2_sd,
    if(count(ch4_avg) < (SELECT min_count FROM gates WHERE variable = 'CH4_Avg'), NULL, avg(ch4_avg)) AS ch4_avg,
    if(count(ch4_sd) < (SELECT min_count FROM gates WHERE variable = 'CH4_SD'), NULL, avg(ch4_sd)) AS ch4_sd,
    if(count(height) < (SELECT min_count FROM gates WHERE variable = 'Height'), NULL, avg(height)) AS height
FROM l0_minutes
GROUP BY 1, 2
