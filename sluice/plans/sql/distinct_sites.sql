-- Distinct site ids as written, null once.
SELECT DISTINCT site_id FROM scada_readings
