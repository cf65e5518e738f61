WITH successive AS (
    SELECT path, site, header, lag(path) OVER arrival AS previous_path, lag(header) OVER arrival AS previous
    FROM raw_logs JOIN (${log_headers}) USING (path)
    WINDOW arrival AS (PARTITION BY site ORDER BY arrived_at, path)
)
SELECT path, site, previous_path,
    coalesce(array_to_string(list_sort(list_distinct([x FOR x IN header IF x NOT IN previous])), ' '), '') AS added,
    coalesce(array_to_string(list_sort(list_distinct([x FOR x IN previous IF x NOT IN header])), ' '), '') AS removed
FROM successive
WHERE header <> previous
