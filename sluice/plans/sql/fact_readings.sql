-- One fact row per silver reading with site, date and event keys.
-- uses: silver_readings
SELECT ('0x' || substr(md5(site_id), 1, 15))::BIGINT AS site_key,
       (year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp"))::INTEGER AS date_key,
       ('0x' || substr(md5(CASE WHEN possible_pump_failure_flag THEN 'PUMP_FAILURE'
                                WHEN rapid_rise_flag THEN 'RAPID_RISE'
                                WHEN high_level_flag THEN 'HIGH_LEVEL' ELSE 'NORMAL' END), 1, 15))::BIGINT
           AS event_key,
       "timestamp", level_m, flow_lps, pressure_bar, pump_status, level_change_m, rapid_rise_flag,
       high_level_flag, possible_pump_failure_flag
FROM silver_readings
