-- Flat, typed station rows from the landed API responses.
-- uses: station_item_rows
SELECT payload_id, fetched_at, position,
       item ->> '$.stationReference' AS station_id,
       item ->> '$.label' AS station_name,
       CASE WHEN json_type(item -> '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN (item ->> '$.lat')::DOUBLE
            WHEN json_type(item -> '$.lat') = 'VARCHAR'
                 AND regexp_full_match(item ->> '$.lat', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(item ->> '$.lat' AS DOUBLE) END AS latitude,
       CASE WHEN json_type(item -> '$.long') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN (item ->> '$.long')::DOUBLE
            WHEN json_type(item -> '$.long') = 'VARCHAR'
                 AND regexp_full_match(item ->> '$.long', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(item ->> '$.long' AS DOUBLE) END AS longitude,
       item ->> '$.riverName' AS river_name,
       item ->> '$.catchmentName' AS catchment_name,
       item ->> '$.town' AS town,
       CASE WHEN json_type(item -> '$.measures') = 'OBJECT'
            THEN TRY_CAST(item ->> '$.measures.latestReading.value' AS DOUBLE) END AS latest_reading,
       CASE WHEN json_type(item -> '$.measures') = 'OBJECT'
            THEN TRY_CAST(item ->> '$.measures.latestReading.dateTime' AS TIMESTAMPTZ) END
           AS latest_reading_time
FROM station_item_rows
