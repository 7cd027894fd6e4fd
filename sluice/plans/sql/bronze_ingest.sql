-- Every landed line, values unchanged (the load time is set by the run).
SELECT source_file, line_no, landed_at, site_id, "timestamp", level_m, flow_lps, pressure_bar,
       pump_status, source_system
FROM scada_readings
