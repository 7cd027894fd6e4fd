-- Intervals between clean readings longer than three times the site's median interval.
-- uses: clean_readings
SELECT site_id, gap_start, gap_end, length / 6e7 AS gap_minutes, usual / 6e7 AS usual_interval_minutes
FROM (SELECT *, median(length) OVER (PARTITION BY site_id) AS usual
      FROM (SELECT site_id, lag("timestamp") OVER w AS gap_start, "timestamp" AS gap_end,
                   epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) AS length
            FROM clean_readings WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")) AS l
      WHERE gap_start IS NOT NULL) AS m
WHERE length > 3 * usual
