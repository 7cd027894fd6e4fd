-- Per site: last reading, its age at the latest reading time overall, and staleness.
-- uses: silver_readings
SELECT site_id, max("timestamp") AS last_reading_at,
       (floor(epoch((SELECT max("timestamp") FROM silver_readings))) - floor(epoch(max("timestamp")))) / 60.0
           AS age_minutes,
       (floor(epoch((SELECT max("timestamp") FROM silver_readings))) - floor(epoch(max("timestamp")))) / 60.0 > 30
           AS stale
FROM silver_readings GROUP BY site_id
