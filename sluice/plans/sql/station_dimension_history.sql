-- Versions of each station's description with the time each was valid.
-- uses: station_items
SELECT station_id, row_number() OVER w AS version, station_name, latitude, longitude, river_name,
       catchment_name, town, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       lead(fetched_at) OVER w IS NULL AS is_current
FROM (
    SELECT *, lag(fetched_at) OVER s IS NULL OR description IS DISTINCT FROM lag(description) OVER s AS changed
    FROM (SELECT *, row(station_name, latitude, longitude, river_name, catchment_name, town)::VARCHAR AS description,
                 row_number() OVER (PARTITION BY station_id, fetched_at
                                    ORDER BY payload_id DESC, position DESC) AS rn
          FROM station_items WHERE station_id IS NOT NULL) AS i
    WHERE rn = 1 WINDOW s AS (PARTITION BY station_id ORDER BY fetched_at)
) AS c
WHERE changed WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
