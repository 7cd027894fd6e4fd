-- Per site with a rapid rise: count, first and last flagged time, largest change.
-- uses: silver_readings
SELECT site_id, count(*)::BIGINT AS rapid_rise_events, min("timestamp") AS first_flagged_at,
       max("timestamp") AS last_flagged_at, max(level_change_m) AS largest_level_change_m
FROM silver_readings WHERE rapid_rise_flag GROUP BY site_id ORDER BY site_id
