WITH held AS (
    SELECT site, local_time, [co_avg, co_sd, co2_avg, co2_sd, ch4_avg, ch4_sd, height, mpvposition, h2o] AS ours
    FROM l0_minutes
),
headers AS (
    SELECT site, file_name, [
        list_position(['CO_Avg', 'CO_SD', 'CO2_Avg', 'CO2_SD', 'CH4_Avg', 'CH4_SD', 'Height', 'MPVPosition', 'H2O'], name)
        FOR name IN string_split(line, ',')
    ] AS slots
    FROM published_lines WHERE line_no = 6
),
published AS (
    SELECT site, local_time, slots, [co_avg, co_sd, co2_avg, co2_sd, ch4_avg, ch4_sd, height, mpvposition, h2o] AS theirs
    FROM (${import_published_files}) JOIN headers USING (site, file_name)
),
judged AS (
    SELECT site, strftime(local_time, '%Y-%m') AS month, CASE
        WHEN theirs IS NULL THEN 'not_exported'
        WHEN ours IS NULL THEN 'not_stored'
        WHEN list_bool_or([round_even(ours[slot] * 1e4, 0) / 1e4 IS DISTINCT FROM theirs[slot] FOR slot IN slots])
            THEN 'changed'
        ELSE 'matching'
    END AS verdict
    FROM held FULL JOIN published USING (site, local_time)
)
SELECT site, month,
    count(*) FILTER (verdict = 'matching') AS matching, count(*) FILTER (verdict = 'changed') AS changed,
    count(*) FILTER (verdict = 'not_exported') AS not_exported, count(*) FILTER (verdict = 'not_stored') AS not_stored
FROM judged
GROUP BY site, month
