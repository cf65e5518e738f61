SELECT path, site, length(content) AS chars
FROM raw_logs
WHERE (contains(path, '202403') OR contains(path, '202404')) AND path NOT ILIKE '%backup%'
