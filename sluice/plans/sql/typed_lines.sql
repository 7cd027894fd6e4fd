-- Landed lines with typed time, measures and normalised status, raw text kept alongside.
SELECT
    source_file,
    line_no,
    landed_at,
    site_id,
    CASE WHEN regexp_full_match("timestamp",
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
         THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS "timestamp",
    CASE WHEN regexp_full_match(level_m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(level_m), '[+-]?(inf|infinity)')
         THEN TRY_CAST(level_m AS DOUBLE) END AS level_m,
    CASE WHEN regexp_full_match(flow_lps, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(flow_lps), '[+-]?(inf|infinity)')
         THEN TRY_CAST(flow_lps AS DOUBLE) END AS flow_lps,
    CASE WHEN regexp_full_match(pressure_bar, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(pressure_bar), '[+-]?(inf|infinity)')
         THEN TRY_CAST(pressure_bar AS DOUBLE) END AS pressure_bar,
    upper(trim(pump_status, ' ')) AS pump_status,
    pump_status AS raw_pump_status,
    source_system,
    "timestamp" AS text_timestamp,
    level_m AS text_level_m,
    flow_lps AS text_flow_lps,
    pressure_bar AS text_pressure_bar
FROM scada_readings
