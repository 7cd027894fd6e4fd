-- Stretches in which a never negative sum of level excesses stays above zero and passes one metre.
-- uses: clean_readings
SELECT site_id, min("timestamp") AS shift_start, min("timestamp") FILTER (WHERE total > 1) AS detected_at,
       arg_min("timestamp", (-total, "timestamp")) AS shift_end, any_value(normal)::DOUBLE AS normal_level_m,
       max(total)::DOUBLE AS peak_excess_m, arg_min(n, (-total, "timestamp")) - min(n) + 1 AS readings
FROM (SELECT *, count(*) FILTER (WHERE total = 0) OVER w AS shift
      FROM (SELECT *, so_far - least(0, min(so_far) OVER w) AS total
            FROM (SELECT *, sum(level - normal - 0.2) OVER w AS so_far, row_number() OVER w AS n
                  FROM (SELECT *, ((quantile_disc(level, 0.5) OVER s - quantile_disc(-level, 0.5) OVER s)
                                  * 0.5)::DECIMAL(38, 4) AS normal
                        FROM (SELECT site_id, "timestamp", round(level_m::VARCHAR::DECIMAL(38, 10), 3)::DECIMAL(30, 4) AS level
                              FROM clean_readings WHERE isfinite(level_m)) AS r
                        WINDOW s AS (PARTITION BY site_id)) AS m
                  WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")) AS p
            WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")) AS e
      WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")) AS t
WHERE total > 0 GROUP BY site_id, shift HAVING max(total) > 1
