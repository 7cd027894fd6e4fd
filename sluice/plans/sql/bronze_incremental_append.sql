-- Each distinct landed file line exactly once.
SELECT DISTINCT source_file, line_no, landed_at, site_id, "timestamp", level_m, flow_lps,
       pressure_bar, pump_status, source_system
FROM scada_readings
