-- Clean readings with previous-reading features and the three flags (audit times left out).
-- uses: clean_readings
SELECT *,
       COALESCE(rapid_rise_flag AND pump_status = 'ON' AND high_level_flag, false)
           AS possible_pump_failure_flag
FROM (
    SELECT *,
           COALESCE(level_change_m > 4e-1, false) AS rapid_rise_flag,
           COALESCE(level_m > 2e0, false) AS high_level_flag,
           CASE WHEN minutes_since_previous > 0 THEN
                CASE WHEN isinf(level_change_m / minutes_since_previous)
                       OR isnan(level_change_m / minutes_since_previous)
                     THEN level_change_m / minutes_since_previous
                     ELSE round((level_change_m / minutes_since_previous)::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE
                END
           END AS level_rate_m_per_min
    FROM (
        SELECT *,
               (floor(epoch("timestamp")) - floor(epoch(previous_timestamp))) / 60.0
                   AS minutes_since_previous,
               CASE WHEN isinf(level_m - previous_level_m) OR isnan(level_m - previous_level_m)
                    THEN level_m - previous_level_m
                    ELSE round((level_m - previous_level_m)::VARCHAR::DECIMAL(38, 24), 3)::DOUBLE
               END AS level_change_m
        FROM (
            SELECT *,
                   lag("timestamp") OVER (PARTITION BY site_id ORDER BY "timestamp") AS previous_timestamp,
                   lag(level_m) OVER (PARTITION BY site_id ORDER BY "timestamp") AS previous_level_m
            FROM clean_readings
        ) AS l
    ) AS c
) AS f
