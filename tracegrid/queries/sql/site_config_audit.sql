WITH samples AS (FROM raw_samples),
senders AS (
    SELECT site, count(*) AS sample_rows, count(COLUMNS(['co', 'co2_dry', 'ch4_dry', 'mpvposition', 'h2o']))
    FROM (${measured_samples}) GROUP BY site
),
enabled AS (SELECT site, list(variable) AS raw FROM site_variables WHERE stage = 'raw' GROUP BY site),
checked AS (
    SELECT site, unnest(CASE WHEN utc_offset IS NULL THEN ['unregistered'] ELSE [
        CASE WHEN height IS NULL THEN 'no_height' END,
        CASE WHEN described.site IS NULL THEN 'no_description'
            WHEN (name || state || north || west || masl || ut) IS NULL THEN 'incomplete_description' END,
        CASE WHEN NOT regexp_full_match(ut, '\d+(\.\d+)?') OR try_cast(ut AS DOUBLE) <> -utc_offset
            THEN 'offset_mismatch' END,
        CASE WHEN list_has_all(raw, ['species', 'CO', 'CO2_dry', 'CH4_dry']) IS NOT TRUE
            THEN 'required_not_enabled' END,
        CASE WHEN 'CO' IN raw AND co = 0 OR 'CO2_dry' IN raw AND co2_dry = 0 OR 'CH4_dry' IN raw AND ch4_dry = 0
            OR 'MPVPosition' IN raw AND mpvposition = 0 OR 'H2O' IN raw AND h2o = 0 THEN 'enabled_not_reported' END
    ] END) AS problem, sample_rows
    FROM senders
    LEFT JOIN sites USING (site) LEFT JOIN site_descriptions AS described USING (site) LEFT JOIN enabled USING (site)
)
FROM checked WHERE problem IS NOT NULL
