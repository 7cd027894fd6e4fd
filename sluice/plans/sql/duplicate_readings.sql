-- Every repeat of a (site, reading time) after its first line, with that first line's position.
-- uses: gate_lines
SELECT source_file, line_no, landed_at, site_id, "timestamp", first_source_file, first_line_no
FROM gate_lines
WHERE f_dup
