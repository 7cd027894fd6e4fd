-- Silver rows (the run's audit times excepted).
-- uses: silver_readings
SELECT * FROM silver_readings
