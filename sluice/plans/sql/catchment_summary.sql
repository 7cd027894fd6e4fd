-- Current stations per catchment: count, rivers, mean and latest reading.
-- uses: station_snapshot_upsert
SELECT catchment_name, count(*)::BIGINT AS stations, count(DISTINCT river_name)::BIGINT AS rivers,
       avg(latest_reading) AS avg_latest_reading, max(latest_reading_time) AS last_reading_at
FROM station_snapshot_upsert GROUP BY catchment_name
