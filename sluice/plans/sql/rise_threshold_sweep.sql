-- Rises, failures and sites flagged at each candidate rise threshold.
-- uses: silver_readings
SELECT t.threshold_m,
       count(s.site_id)::BIGINT AS rises,
       count(s.site_id) FILTER (WHERE s.pump_status = 'ON' AND s.level_m > 2e0)::BIGINT AS failures,
       count(DISTINCT s.site_id)::BIGINT AS sites
FROM (VALUES (2e-1), (3e-1), (4e-1), (5e-1), (6e-1)) AS t(threshold_m)
LEFT JOIN silver_readings AS s ON s.level_change_m > t.threshold_m
GROUP BY t.threshold_m ORDER BY t.threshold_m
