-- Reported station levels beside the linked site's last reading of the hour before.
-- uses: station_items, station_site_link, clean_readings
SELECT site_id, station_id, reading_time, station_level,
       CASE WHEN recent THEN own_time END AS site_timestamp,
       CASE WHEN recent THEN own_level END AS site_level_m,
       CASE WHEN recent THEN station_level - own_level END AS level_difference
FROM (
    SELECT v.*, c."timestamp" AS own_time, c.level_m AS own_level,
           c."timestamp" >= v.at_utc - INTERVAL 1 HOUR AS recent
    FROM (SELECT l.site_id, l.station_id, i.latest_reading_time AS reading_time, i.latest_reading AS station_level,
                 i.latest_reading_time AT TIME ZONE 'UTC' AS at_utc
          FROM station_site_link AS l
          JOIN (SELECT *, row_number() OVER (PARTITION BY station_id, latest_reading_time
                                             ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS rn
                FROM station_items WHERE latest_reading IS NOT NULL AND latest_reading_time IS NOT NULL) AS i
            ON i.station_id = l.station_id AND i.rn = 1) AS v
    ASOF LEFT JOIN clean_readings AS c ON c.site_id = v.site_id AND v.at_utc >= c."timestamp"
) AS j
