-- One row per element of a non-empty items array of a parseable JSON object body.
SELECT p.payload_id, p.fetched_at, (i.pos - 1)::INTEGER AS position, i.item
FROM (SELECT payload_id, fetched_at, body FROM station_payloads
      WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                      AND json_type(json_extract(body, '$.items')) = 'ARRAY' ELSE false END) AS p,
     LATERAL (SELECT unnest(json_extract(p.body, '$.items')::JSON[]) AS item,
                     unnest(generate_series(1, json_array_length(json_extract(p.body, '$.items'))::BIGINT)) AS pos) AS i
