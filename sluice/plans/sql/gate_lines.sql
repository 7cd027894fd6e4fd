-- Every landed line with a flag per reading rule (true = fails) and its key's first line.
-- uses: typed_lines
SELECT *,
       site_id IS NULL AS f_site,
       "timestamp" IS NULL AS f_time,
       COALESCE(level_m IS NULL OR level_m < 0, true) AS f_level,
       COALESCE(flow_lps IS NULL OR flow_lps < 0, true) AS f_flow,
       COALESCE(raw_pump_status NOT IN ('ON', 'OFF', 'AUTO'), true) AS f_status,
       row_number() OVER k > 1 AS f_dup,
       first_value(source_file) OVER k AS first_source_file,
       first_value(line_no) OVER k AS first_line_no
FROM typed_lines
WINDOW k AS (PARTITION BY site_id, "timestamp" ORDER BY landed_at, source_file, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
