WITH samples AS (FROM raw_samples)
SELECT DISTINCT source_file, line_no, round_even(COLUMNS(['co', 'co2_dry', 'ch4_dry']) * 1e4, 0) / 1e4
FROM (${measured_samples})
