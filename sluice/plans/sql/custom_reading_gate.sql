-- Lines that fail the three default rules given as data, names in byte order.
-- uses: gate_lines
SELECT source_file, line_no, landed_at, site_id, "timestamp", level_m, flow_lps, pressure_bar, pump_status,
       list_filter([CASE WHEN level_m > 2 AND pump_status = 'ON' THEN 'high_level_on' END,
                    CASE WHEN pressure_bar IS NULL OR pressure_bar < 0 THEN 'missing_pressure' END,
                    CASE WHEN f_dup THEN 'repeated_reading' END], lambda x: x IS NOT NULL) AS failed_rules
FROM gate_lines
WHERE (level_m > 2 AND pump_status = 'ON') OR pressure_bar IS NULL OR pressure_bar < 0 OR f_dup
