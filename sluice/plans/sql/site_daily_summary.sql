-- Per site and day: counts, level / flow / pressure statistics and flag counts.
-- uses: silver_readings
SELECT site_id, CAST("timestamp" AS DATE) AS reading_date, count(*)::BIGINT AS readings,
       min(level_m) AS min_level_m, max(level_m) AS max_level_m, avg(level_m) AS avg_level_m,
       avg(flow_lps) AS avg_flow_lps, avg(pressure_bar) AS avg_pressure_bar,
       count(*) FILTER (WHERE rapid_rise_flag)::BIGINT AS rapid_rises,
       count(*) FILTER (WHERE possible_pump_failure_flag)::BIGINT AS pump_failures
FROM silver_readings GROUP BY 1, 2
