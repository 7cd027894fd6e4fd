-- Silver rows flagged as rapid rises, with the reading each was compared to.
-- uses: silver_readings
SELECT site_id, "timestamp", previous_timestamp, level_m, previous_level_m, level_change_m,
       minutes_since_previous, level_rate_m_per_min, pump_status, rapid_rise_flag
FROM silver_readings WHERE rapid_rise_flag ORDER BY site_id, "timestamp"
