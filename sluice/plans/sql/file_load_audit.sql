-- Per landed file: lines, distinct lines, gate outcome and the span of reading times.
-- uses: gate_lines
SELECT source_file, min(landed_at) AS landed_at, count(*)::BIGINT AS lines,
       count(DISTINCT line_no)::BIGINT AS distinct_lines,
       count(*) FILTER (WHERE NOT (f_site OR f_time OR f_level OR f_flow OR f_status OR f_dup))::BIGINT
           AS passed_lines,
       count(*) FILTER (WHERE f_site OR f_time OR f_level OR f_flow OR f_status OR f_dup)::BIGINT
           AS rejected_lines,
       min("timestamp") AS first_reading_at, max("timestamp") AS last_reading_at
FROM gate_lines
GROUP BY source_file
