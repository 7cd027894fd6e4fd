-- Per site with a possible failure: count, first and last, largest change, highest level.
-- uses: silver_readings
SELECT site_id, count(*)::BIGINT AS possible_failure_events, min("timestamp") AS first_detected_at,
       max("timestamp") AS last_detected_at, max(level_change_m) AS largest_level_change_m,
       max(level_m) AS highest_level_m
FROM silver_readings WHERE possible_pump_failure_flag GROUP BY site_id ORDER BY site_id
