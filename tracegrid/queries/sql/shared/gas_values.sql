-- The non-null minute means, one row per gas.
UNPIVOT (SELECT site, local_time, co_avg AS co, co2_avg AS co2, ch4_avg AS ch4 FROM l0_minutes)
ON co, co2, ch4 INTO NAME gas VALUE value
