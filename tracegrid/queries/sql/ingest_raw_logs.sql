SELECT site, source_file, line_no, utc_time,
    CASE WHEN regexp_full_match(COLUMNS('^v_(.*)'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(COLUMNS('^v_(.*)') AS DOUBLE))
        THEN nullif(nullif(try_cast(COLUMNS('^v_(.*)') AS DOUBLE), -9999), -99999) END AS "\1"
FROM (
    SELECT site, path AS source_file, line_no, utc_time,
        fields[list_position(header, 'species')] AS v_species,
        fields[list_position(header, 'CO')] AS v_co,
        fields[list_position(header, 'CO2_dry')] AS v_co2_dry,
        fields[list_position(header, 'CH4_dry')] AS v_ch4_dry,
        fields[list_position(header, 'MPVPosition')] AS v_mpvposition,
        fields[list_position(header, 'H2O')] AS v_h2o
    FROM (${log_data_lines})
    WHERE utc_time IS NOT NULL AND len(fields) <= len(header)
)
