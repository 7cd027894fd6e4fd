-- Bronze rows, silver rows and the rows silver cleaning removed.
-- uses: silver_readings
SELECT b.n::BIGINT AS bronze_rows, s.n::BIGINT AS silver_rows, (b.n - s.n)::BIGINT AS removed_rows
FROM (SELECT count(*) AS n FROM scada_readings) AS b, (SELECT count(*) AS n FROM silver_readings) AS s
