-- Station items that break none of the five station rules.
-- uses: station_gate_lines
SELECT payload_id, position, station_id, station_name, latitude, longitude, river_name,
       catchment_name, town, latest_reading, latest_reading_time
FROM station_gate_lines WHERE NOT (f_id OR f_name OR f_lat OR f_lon OR f_dup)
