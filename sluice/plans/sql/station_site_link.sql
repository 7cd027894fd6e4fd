-- Each site's station: the one it refers to, or else the nearest by great-circle distance.
-- uses: station_snapshot_upsert
SELECT site_id, station_id,
       CASE WHEN referred THEN 'reference' WHEN station_id IS NOT NULL THEN 'nearest' ELSE 'none' END AS link,
       distance_km
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id
                                 ORDER BY referred DESC, round(distance_km, 6), station_id) AS choice
    FROM (
        SELECT r.site_id, s.station_id, COALESCE(s.station_id = r.station_reference, false) AS referred,
               CASE WHEN r.latitude BETWEEN -90 AND 90 AND r.longitude BETWEEN -180 AND 180
                     AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
                    THEN 2 * 6371e0 * asin(least(1, sqrt(
                         pow(sin(radians(s.latitude - r.latitude) / 2), 2)
                         + cos(radians(r.latitude)) * cos(radians(s.latitude))
                           * pow(sin(radians(s.longitude - r.longitude) / 2), 2)))) END AS distance_km
        FROM site_register AS r
        LEFT JOIN station_snapshot_upsert AS s
          ON s.station_id = r.station_reference
          OR (r.latitude BETWEEN -90 AND 90 AND r.longitude BETWEEN -180 AND 180
              AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180)
    ) AS d
) AS c
WHERE choice = 1
