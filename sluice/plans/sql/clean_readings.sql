-- Usable typed readings, the first line in input order per (site_id, timestamp).
-- uses: typed_lines
SELECT site_id, "timestamp", level_m, flow_lps, pressure_bar, pump_status, source_system,
       source_file, line_no, landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, "timestamp"
                                 ORDER BY landed_at, source_file, line_no) AS rn
    FROM typed_lines
    WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND level_m >= 0 AND flow_lps >= 0 AND pressure_bar >= 0
      AND NOT isnan(level_m) AND NOT isnan(flow_lps) AND NOT isnan(pressure_bar)
      AND pump_status IN ('ON', 'OFF', 'AUTO')
) AS t
WHERE rn = 1
