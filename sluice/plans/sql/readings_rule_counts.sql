-- Failing lines per reading rule, all six rules present.
-- uses: gate_lines
SELECT rule, failed_rows::BIGINT AS failed_rows FROM (
    SELECT 'missing_site_id' AS rule, count(*) FILTER (WHERE f_site) AS failed_rows FROM gate_lines
    UNION ALL SELECT 'invalid_timestamp', count(*) FILTER (WHERE f_time) FROM gate_lines
    UNION ALL SELECT 'invalid_level', count(*) FILTER (WHERE f_level) FROM gate_lines
    UNION ALL SELECT 'invalid_flow', count(*) FILTER (WHERE f_flow) FROM gate_lines
    UNION ALL SELECT 'invalid_pump_status', count(*) FILTER (WHERE f_status) FROM gate_lines
    UNION ALL SELECT 'duplicate_reading', count(*) FILTER (WHERE f_dup) FROM gate_lines
) AS c
