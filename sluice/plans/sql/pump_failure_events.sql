-- Silver rows flagged as possible pump failures.
-- uses: silver_readings
SELECT site_id, "timestamp", previous_timestamp, level_m, previous_level_m, level_change_m,
       minutes_since_previous, level_rate_m_per_min, pump_status, rapid_rise_flag,
       high_level_flag, possible_pump_failure_flag
FROM silver_readings WHERE possible_pump_failure_flag ORDER BY site_id, "timestamp"
