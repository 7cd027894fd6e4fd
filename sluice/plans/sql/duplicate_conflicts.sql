-- (site, reading time) keys delivered with at least two differing versions of the values.
-- uses: typed_lines
SELECT site_id, "timestamp", count(*)::BIGINT AS copies,
       count(DISTINCT (level_m, flow_lps, pressure_bar, pump_status))::BIGINT AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM typed_lines
WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY site_id, "timestamp"
HAVING count(DISTINCT (level_m, flow_lps, pressure_bar, pump_status)) >= 2
