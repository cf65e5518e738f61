SELECT *, count(*) OVER same_hour AS site_count, median(co2) OVER same_hour AS network_median,
    co2 - network_median AS anomaly
FROM (${utc_hourly_co2})
WINDOW same_hour AS (PARTITION BY utc_hour)
QUALIFY site_count >= 3
