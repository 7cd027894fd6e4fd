-- First twenty silver rows by site and time.
-- uses: silver_readings
SELECT site_id, "timestamp", level_m, pump_status, level_change_m, rapid_rise_flag
FROM silver_readings ORDER BY site_id, "timestamp" LIMIT 20
