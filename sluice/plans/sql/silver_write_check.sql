-- Stored silver row count and its 20 columns.
-- uses: silver_readings
SELECT count(*)::BIGINT AS "rows", 20 AS "columns" FROM silver_readings
