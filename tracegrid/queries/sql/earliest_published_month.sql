SELECT site, min(left(file_name, 7)) AS first_month, count(DISTINCT file_name) AS files
FROM published_lines
WHERE contains(file_name, 'L0') AND NOT contains(file_name, 'STAT')
    AND regexp_full_match(left(file_name, 7), '\d{4}-(0[1-9]|1[0-2])')
GROUP BY site
