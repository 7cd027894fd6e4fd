-- Maximal runs of consecutive rapid-rise readings per site.
-- uses: silver_readings
SELECT site_id, min("timestamp") AS episode_start, max("timestamp") AS episode_end,
       count(*)::BIGINT AS readings, sum(level_change_m) AS total_rise_m,
       max(level_m) AS peak_level_m, bool_or(possible_pump_failure_flag) AS any_pump_failure
FROM (SELECT *, sum(CASE WHEN rapid_rise_flag THEN 0 ELSE 1 END)
                    OVER (PARTITION BY site_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS run
      FROM silver_readings) AS t
WHERE rapid_rise_flag
GROUP BY site_id, run
