-- The text of the relation cells (site, folder, file_name, local_time, name, value), laid out by the relation listed.
WITH files AS (SELECT DISTINCT site, folder, file_name FROM cells),
headings AS (
    SELECT site, string_agg(variable, ',' ORDER BY ordinal, variable) AS names,
        string_agg(coalesce(unit, ''), ',' ORDER BY ordinal, variable) AS units
    FROM listed GROUP BY site
),
lines AS (
    SELECT site, folder, file_name, unnest(range(8)) AS line_no,
        unnest([
            'Example Observatory Network',
            concat(name, ' (', site, '), ', state),
            concat('Lat ', north, ' N, Lon ', west, ' W, Alt ', masl, ' masl'),
            concat('Time UTC-', ut, 'h'),
            'Greenhouse Gas data',
            ' ',
            concat_ws(',', 'Time', names),
            concat_ws(',', 'yyyy-mm-dd HH:MM:SS', units)
        ]) AS line
    FROM files LEFT JOIN site_descriptions USING (site) LEFT JOIN headings USING (site)
    UNION ALL
    SELECT site, folder, file_name, 7 + row_number() OVER (PARTITION BY site, folder, file_name ORDER BY local_time),
        concat_ws(',', strftime(local_time, '%Y-%m-%d %H:%M:%S'),
            string_agg(coalesce(regexp_replace(printf('%.4f', value + 0.0), '0{1,3}\z', ''), 'null'), ','
                ORDER BY ordinal, variable) FILTER (variable IS NOT NULL))
    FROM cells LEFT JOIN (SELECT *, lower(variable) AS name FROM listed) USING (site, name)
    GROUP BY site, folder, file_name, local_time
)
SELECT * REPLACE (regexp_replace(line, '[\r\n]|[^\x{00}-\x{FF}]', '?', 'g') AS line) FROM lines
