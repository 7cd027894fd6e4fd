-- Every rejected line with its raw text and the names of all rules it breaks.
-- uses: gate_lines
SELECT source_file, line_no, landed_at, site_id, text_timestamp AS "timestamp",
       text_level_m AS level_m, text_flow_lps AS flow_lps, text_pressure_bar AS pressure_bar,
       raw_pump_status AS pump_status,
       list_filter([CASE WHEN f_site THEN 'missing_site_id' END,
                    CASE WHEN f_time THEN 'invalid_timestamp' END,
                    CASE WHEN f_level THEN 'invalid_level' END,
                    CASE WHEN f_flow THEN 'invalid_flow' END,
                    CASE WHEN f_status THEN 'invalid_pump_status' END,
                    CASE WHEN f_dup THEN 'duplicate_reading' END], lambda x: x IS NOT NULL) AS failed_rules
FROM gate_lines
WHERE f_site OR f_time OR f_level OR f_flow OR f_status OR f_dup
