-- Responses that yield no station rows, with the first reason that applies.
SELECT payload_id, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                THEN 'unparseable'
            ELSE 'no_items' END AS reason
FROM station_payloads
WHERE NOT COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                        AND json_type(json_extract(body, '$.items')) = 'ARRAY'
                        AND json_array_length(json_extract(body, '$.items')) > 0 END, false)
