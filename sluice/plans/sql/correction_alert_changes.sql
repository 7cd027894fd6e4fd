-- Readings whose flags differ between the first and the last delivered version of every reading.
-- uses: typed_lines
SELECT site_id, "timestamp", max(level_m) FILTER (WHERE NOT corrected) AS level_m,
       max(level_m) FILTER (WHERE corrected) AS corrected_level_m,
       bool_or(rise) FILTER (WHERE NOT corrected) AS rapid_rise_flag,
       bool_or(rise) FILTER (WHERE corrected) AS corrected_rapid_rise_flag,
       bool_or(failure) FILTER (WHERE NOT corrected) AS possible_pump_failure_flag,
       bool_or(failure) FILTER (WHERE corrected) AS corrected_pump_failure_flag
FROM (
    SELECT *, rise AND pump_status = 'ON' AND level_m > 2e0 AS failure
    FROM (
        SELECT *, COALESCE(CASE WHEN isfinite(change) THEN round(change::VARCHAR::DECIMAL(38, 24), 3)::DOUBLE
                                ELSE change END > 4e-1, false) AS rise
        FROM (
            SELECT *, level_m - lag(level_m) OVER (PARTITION BY corrected, site_id ORDER BY "timestamp") AS change
            FROM (
                SELECT site_id, "timestamp", level_m, pump_status, corrected,
                       row_number() OVER (PARTITION BY corrected, site_id, "timestamp"
                                          ORDER BY CASE WHEN corrected THEN -position ELSE position END) AS rn
                FROM (SELECT *, row_number() OVER (ORDER BY landed_at, source_file, line_no) AS position
                      FROM typed_lines) AS t
                CROSS JOIN (VALUES (false), (true)) AS v(corrected)
                WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL
                  AND level_m >= 0 AND flow_lps >= 0 AND pressure_bar >= 0
                  AND pump_status IN ('ON', 'OFF', 'AUTO')
            ) AS r
            WHERE rn = 1
        ) AS l
    ) AS c
) AS f
GROUP BY site_id, "timestamp"
HAVING rapid_rise_flag <> corrected_rapid_rise_flag
    OR possible_pump_failure_flag <> corrected_pump_failure_flag
