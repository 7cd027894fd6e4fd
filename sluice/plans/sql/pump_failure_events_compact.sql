-- Compact view of possible pump failures.
-- uses: silver_readings
SELECT site_id, "timestamp", level_m, previous_level_m, level_change_m, level_rate_m_per_min,
       pump_status, possible_pump_failure_flag
FROM silver_readings WHERE possible_pump_failure_flag ORDER BY site_id, "timestamp"
