-- Times when a site had no current reading for six hours while data kept landing.
-- uses: typed_lines
SELECT site_id, last_reading_at, last_reading_at AT TIME ZONE 'UTC' + INTERVAL 6 HOUR AS silent_from, silent_until
FROM (SELECT site_id, max(latest) OVER (PARTITION BY site_id ORDER BY landed_at) AS last_reading_at,
             lead(landed_at) OVER (PARTITION BY site_id ORDER BY landed_at) AS silent_until
      FROM (SELECT site_id, landed_at, max("timestamp") AS latest FROM typed_lines
            WHERE site_id IS NOT NULL AND "timestamp" AT TIME ZONE 'UTC'
                  BETWEEN landed_at - INTERVAL 6 HOUR AND landed_at GROUP BY 1, 2) AS c) AS l
WHERE last_reading_at AT TIME ZONE 'UTC' + INTERVAL 6 HOUR
      < coalesce(silent_until, (SELECT max(landed_at) FROM scada_readings))
