-- Null values and blank text per landed reading column.
SELECT column_name, nulls::BIGINT AS nulls, blanks::BIGINT AS blanks FROM (
    SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls,
           count(*) FILTER (WHERE regexp_full_match(source_file, '\s*')) AS blanks FROM scada_readings
    UNION ALL SELECT 'line_no', count(*) FILTER (WHERE line_no IS NULL), 0 FROM scada_readings
    UNION ALL SELECT 'landed_at', count(*) FILTER (WHERE landed_at IS NULL), 0 FROM scada_readings
    UNION ALL SELECT 'site_id', count(*) FILTER (WHERE site_id IS NULL),
           count(*) FILTER (WHERE regexp_full_match(site_id, '\s*')) FROM scada_readings
    UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL),
           count(*) FILTER (WHERE regexp_full_match("timestamp", '\s*')) FROM scada_readings
    UNION ALL SELECT 'level_m', count(*) FILTER (WHERE level_m IS NULL),
           count(*) FILTER (WHERE regexp_full_match(level_m, '\s*')) FROM scada_readings
    UNION ALL SELECT 'flow_lps', count(*) FILTER (WHERE flow_lps IS NULL),
           count(*) FILTER (WHERE regexp_full_match(flow_lps, '\s*')) FROM scada_readings
    UNION ALL SELECT 'pressure_bar', count(*) FILTER (WHERE pressure_bar IS NULL),
           count(*) FILTER (WHERE regexp_full_match(pressure_bar, '\s*')) FROM scada_readings
    UNION ALL SELECT 'pump_status', count(*) FILTER (WHERE pump_status IS NULL),
           count(*) FILTER (WHERE regexp_full_match(pump_status, '\s*')) FROM scada_readings
    UNION ALL SELECT 'source_system', count(*) FILTER (WHERE source_system IS NULL),
           count(*) FILTER (WHERE regexp_full_match(source_system, '\s*')) FROM scada_readings
) AS c
