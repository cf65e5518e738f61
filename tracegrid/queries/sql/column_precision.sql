WITH counts AS (
    SELECT site, month, variable,
        greatest(1, length(rtrim(split_part(printf('%.10f', value), '.', 2), '0')))::INTEGER AS places,
        count(*) AS n_at_places
    FROM (UNPIVOT (${stored_minutes}) ON COLUMNS(* EXCLUDE (site, month, local_time)) INTO NAME variable VALUE value)
    GROUP BY ALL
)
SELECT site, month, variable, places,
    (sum(n_at_places) OVER (PARTITION BY site, month, variable))::BIGINT AS n, n_at_places
FROM counts
QUALIFY row_number() OVER (PARTITION BY site, month, variable ORDER BY n_at_places DESC, places) = 1
