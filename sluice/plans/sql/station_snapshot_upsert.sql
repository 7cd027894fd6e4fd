-- Every station's newest item values, first and last seen times, and distinct payloads.
-- uses: station_items
SELECT n.station_id, n.station_name, n.latitude, n.longitude, n.river_name, n.catchment_name, n.town,
       n.latest_reading, n.latest_reading_time, a.first_seen_at, a.last_seen_at, a.snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                   ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS rn
      FROM station_items WHERE station_id IS NOT NULL) AS n
JOIN (SELECT station_id, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
             count(DISTINCT payload_id)::BIGINT AS snapshots
      FROM station_items WHERE station_id IS NOT NULL GROUP BY station_id) AS a USING (station_id)
WHERE n.rn = 1
