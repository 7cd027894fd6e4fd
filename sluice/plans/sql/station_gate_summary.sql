-- Station items in, passed and removed by the station gate.
-- uses: station_gate_lines
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE NOT (f_id OR f_name OR f_lat OR f_lon OR f_dup))::BIGINT AS passed_rows,
       count(*) FILTER (WHERE f_id OR f_name OR f_lat OR f_lon OR f_dup)::BIGINT AS removed_rows
FROM station_gate_lines
