-- Failing lines per landing day and rule, plus all lines landed that day.
-- uses: gate_lines
SELECT landed_date, rule, failed_rows::BIGINT AS failed_rows FROM (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, r.rule, count(*) AS failed_rows
    FROM gate_lines,
         (VALUES ('missing_site_id'), ('invalid_timestamp'), ('invalid_level'), ('invalid_flow'),
                 ('invalid_pump_status'), ('duplicate_reading'), ('all_lines')) AS r(rule)
    WHERE (r.rule = 'missing_site_id' AND f_site) OR (r.rule = 'invalid_timestamp' AND f_time)
       OR (r.rule = 'invalid_level' AND f_level) OR (r.rule = 'invalid_flow' AND f_flow)
       OR (r.rule = 'invalid_pump_status' AND f_status) OR (r.rule = 'duplicate_reading' AND f_dup)
       OR r.rule = 'all_lines'
    GROUP BY 1, 2
) AS c
