-- Null values per column of the clean station table.
-- uses: station_ingest
SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL)::BIGINT AS nulls FROM station_ingest
UNION ALL SELECT 'station_name', count(*) FILTER (WHERE station_name IS NULL)::BIGINT FROM station_ingest
UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude))::BIGINT FROM station_ingest
UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude))::BIGINT FROM station_ingest
UNION ALL SELECT 'river_name', count(*) FILTER (WHERE river_name IS NULL)::BIGINT FROM station_ingest
UNION ALL SELECT 'catchment_name', count(*) FILTER (WHERE catchment_name IS NULL)::BIGINT FROM station_ingest
UNION ALL SELECT 'town', count(*) FILTER (WHERE town IS NULL)::BIGINT FROM station_ingest
UNION ALL SELECT 'latest_reading', count(*) FILTER (WHERE latest_reading IS NULL OR isnan(latest_reading))::BIGINT FROM station_ingest
UNION ALL SELECT 'latest_reading_time', count(*) FILTER (WHERE latest_reading_time IS NULL)::BIGINT FROM station_ingest
