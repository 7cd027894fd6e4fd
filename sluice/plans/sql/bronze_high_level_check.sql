-- Lines with level above 2.0 m and raw status exactly ON.
-- uses: typed_lines
SELECT site_id, "timestamp", level_m, raw_pump_status AS pump_status
FROM typed_lines
WHERE level_m > 2e0 AND NOT isnan(level_m) AND raw_pump_status = 'ON'
ORDER BY site_id NULLS FIRST, "timestamp" NULLS FIRST
