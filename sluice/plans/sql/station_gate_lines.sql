-- Station items with a flag per station rule (true = fails).
-- uses: station_items
SELECT *,
       station_id IS NULL AS f_id,
       station_name IS NULL AS f_name,
       COALESCE(latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90, true) AS f_lat,
       COALESCE(longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180, true) AS f_lon,
       row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, payload_id, position) > 1 AS f_dup
FROM station_items
