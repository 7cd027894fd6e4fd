-- Lines in, passed and removed by the reading gate.
-- uses: gate_lines
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE NOT (f_site OR f_time OR f_level OR f_flow OR f_status OR f_dup))::BIGINT
           AS passed_rows,
       count(*) FILTER (WHERE f_site OR f_time OR f_level OR f_flow OR f_status OR f_dup)::BIGINT
           AS removed_rows
FROM gate_lines
