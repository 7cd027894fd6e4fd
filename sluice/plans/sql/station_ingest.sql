-- One row per station reference: its first item in fetch order.
-- uses: station_items
SELECT station_id, station_name, latitude, longitude, river_name, catchment_name, town,
       latest_reading, latest_reading_time
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, payload_id, position) AS rn
      FROM station_items) AS t
WHERE rn = 1
