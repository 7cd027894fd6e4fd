-- Grid slots with no silver reading of that site inside the slot.
-- uses: expected_reading_grid, silver_readings
SELECT g.site_id, g.slot, g.slot_time
FROM expected_reading_grid AS g
WHERE NOT EXISTS (SELECT 1 FROM silver_readings AS s
                  WHERE s.site_id = g.site_id AND s."timestamp" >= g.slot_time
                    AND s."timestamp" < g.slot_time + INTERVAL 15 MINUTE)
