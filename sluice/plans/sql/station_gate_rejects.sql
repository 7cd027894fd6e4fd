-- Rejected station items with the names of all rules they break.
-- uses: station_gate_lines
SELECT payload_id, position, station_id, station_name, latitude, longitude,
       list_filter([CASE WHEN f_id THEN 'missing_station_id' END,
                    CASE WHEN f_name THEN 'missing_station_name' END,
                    CASE WHEN f_lat THEN 'invalid_latitude' END,
                    CASE WHEN f_lon THEN 'invalid_longitude' END,
                    CASE WHEN f_dup THEN 'duplicate_station' END], lambda x: x IS NOT NULL) AS failed_rules
FROM station_gate_lines WHERE f_id OR f_name OR f_lat OR f_lon OR f_dup
