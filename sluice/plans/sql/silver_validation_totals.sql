-- Headline totals of silver.
-- uses: silver_readings
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE rapid_rise_flag)::BIGINT AS rapid_rise_events,
       count(*) FILTER (WHERE possible_pump_failure_flag)::BIGINT AS possible_pump_failure_events,
       count(DISTINCT site_id)::BIGINT AS site_count
FROM silver_readings
