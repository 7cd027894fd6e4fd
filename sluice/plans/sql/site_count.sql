-- Distinct sites counting null as one, and without null.
SELECT (SELECT count(*) FROM (SELECT DISTINCT site_id FROM scada_readings) AS d)::BIGINT AS sites,
       count(DISTINCT site_id)::BIGINT AS sites_non_null
FROM scada_readings
