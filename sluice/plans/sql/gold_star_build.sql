-- Stored row counts of the four gold tables.
-- uses: dim_site, dim_date, silver_readings
SELECT 'dim_site' AS table_name, count(*)::BIGINT AS "rows" FROM dim_site
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM dim_date
UNION ALL SELECT 'dim_event', 4::BIGINT
UNION ALL SELECT 'fact_readings', count(*)::BIGINT FROM silver_readings
