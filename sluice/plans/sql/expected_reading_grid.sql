-- 96 quarter-hour slots from 2026-01-01 00:00 for every silver site.
-- uses: silver_readings
SELECT s.site_id, g.slot::INTEGER AS slot,
       TIMESTAMP '2026-01-01 00:00:00' + g.slot * INTERVAL 15 MINUTE AS slot_time
FROM (SELECT DISTINCT site_id FROM silver_readings) AS s, range(0, 96) AS g(slot)
