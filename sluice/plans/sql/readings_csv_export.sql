-- Silver's seven reading columns.
-- uses: silver_readings
SELECT site_id, "timestamp", level_m, flow_lps, pressure_bar, pump_status, source_system
FROM silver_readings
