-- Raw reading lines with typed time, measures and normalised status; no row dropped.
-- uses: typed_lines
SELECT source_file, line_no, landed_at, site_id, "timestamp", level_m, flow_lps, pressure_bar,
       pump_status, raw_pump_status, source_system
FROM typed_lines
