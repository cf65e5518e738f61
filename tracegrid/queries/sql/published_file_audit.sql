WITH series AS (
    SELECT *, len(string_split(line, ',')) AS width,
        max(width) FILTER (line_no = 6) OVER (PARTITION BY site, file_name) AS header_width
    FROM published_lines
    WHERE contains(file_name, 'L0') AND NOT contains(file_name, 'STAT') AND ends_with(file_name, '.dat')
)
SELECT site, file_name, max(line_no) + 1 - count(*) AS lost_lines, count(*) FILTER (line_no >= 8) AS data_lines,
    data_lines - count(local_time) AS unreadable, count(*) FILTER (line_no >= 8 AND width < header_width) AS short,
    count(local_time) - count(DISTINCT local_time) AS repeats,
    count(DISTINCT local_time) FILTER (strftime(local_time, '%Y-%m') <> left(file_name, 7)) AS strays
FROM series LEFT JOIN (${import_published_files}) USING (site, file_name, line_no)
GROUP BY site, file_name
