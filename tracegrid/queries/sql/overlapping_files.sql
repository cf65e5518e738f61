WITH times AS (SELECT DISTINCT site, source_file, utc_time FROM raw_samples WHERE utc_time IS NOT NULL),
spans AS (SELECT site, source_file, min(utc_time) AS opens, max(utc_time) AS closes FROM times GROUP BY ALL),
pairs AS (
    SELECT site, a.source_file AS file_a, b.source_file AS file_b,
        greatest(a.opens, b.opens) AS overlap_start, least(a.closes, b.closes) AS overlap_end
    FROM spans AS a JOIN spans AS b USING (site)
    WHERE a.source_file < b.source_file AND overlap_start <= overlap_end
),
shared AS (
    SELECT site, a.source_file AS file_a, b.source_file AS file_b, count(*) AS n
    FROM times AS a JOIN times AS b USING (site, utc_time) GROUP BY ALL
)
SELECT pairs.*, coalesce(n, 0) AS shared_times FROM pairs LEFT JOIN shared USING (site, file_a, file_b)
