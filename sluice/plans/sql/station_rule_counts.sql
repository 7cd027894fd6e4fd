-- Failing station items per rule, all five present.
-- uses: station_gate_lines
SELECT 'missing_station_id' AS rule, count(*) FILTER (WHERE f_id)::BIGINT AS failed_rows FROM station_gate_lines
UNION ALL SELECT 'missing_station_name', count(*) FILTER (WHERE f_name)::BIGINT FROM station_gate_lines
UNION ALL SELECT 'invalid_latitude', count(*) FILTER (WHERE f_lat)::BIGINT FROM station_gate_lines
UNION ALL SELECT 'invalid_longitude', count(*) FILTER (WHERE f_lon)::BIGINT FROM station_gate_lines
UNION ALL SELECT 'duplicate_station', count(*) FILTER (WHERE f_dup)::BIGINT FROM station_gate_lines
