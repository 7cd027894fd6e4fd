-- Column name, position and type of the bronze table, with its row count.
SELECT c.column_name, c.position, c.data_type, (SELECT count(*) FROM scada_readings)::BIGINT AS row_count
FROM (VALUES ('source_file', 1, 'string'), ('line_no', 2, 'bigint'), ('landed_at', 3, 'timestamp'),
             ('site_id', 4, 'string'), ('timestamp', 5, 'string'), ('level_m', 6, 'string'),
             ('flow_lps', 7, 'string'), ('pressure_bar', 8, 'string'), ('pump_status', 9, 'string'),
             ('source_system', 10, 'string'), ('ingested_at', 11, 'timestamp'))
     AS c(column_name, position, data_type)
