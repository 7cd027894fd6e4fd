-- Per day: readings, event counts, peak score and sites with a red hour.
-- uses: hourly_risk
SELECT hour_start::DATE AS reading_date, sum(readings)::BIGINT AS readings,
       sum(rises)::BIGINT AS rapid_rise_events, sum(high_readings)::BIGINT AS high_level_readings,
       sum(failures)::BIGINT AS possible_pump_failure_events, max(risk_score) AS peak_risk_score,
       count(DISTINCT site_id) FILTER (WHERE risk_score >= 50)::BIGINT AS red_sites
FROM hourly_risk GROUP BY 1
