-- Pump-failure alarms and pump-failure orders with a match within 24 hours, by threshold and asset type.
-- uses: silver_readings
SELECT threshold_m, asset_type,
       count(*) FILTER (WHERE kind = 'alarm')::BIGINT AS alarms,
       count(*) FILTER (WHERE kind = 'alarm' AND matched)::BIGINT AS confirmed_alarms,
       count(*) FILTER (WHERE kind = 'order')::BIGINT AS orders,
       count(*) FILTER (WHERE kind = 'order' AND matched)::BIGINT AS detected_orders,
       count(*) FILTER (WHERE kind = 'alarm' AND matched) / nullif(count(*) FILTER (WHERE kind = 'alarm'), 0)::DOUBLE AS precision,
       count(*) FILTER (WHERE kind = 'order' AND matched) / nullif(count(*) FILTER (WHERE kind = 'order'), 0)::DOUBLE AS recall
FROM (
  SELECT t.threshold_m, s.site_id,
         CASE WHEN s.level_change_m > t.threshold_m AND s.pump_status = 'ON' AND s.level_m > 2e0 THEN 'alarm' END AS kind,
         EXISTS (SELECT 1 FROM work_orders AS o
                 WHERE o.work_type = 'PUMP_FAILURE' AND o.site_id = s.site_id
                   AND o.raised_at >= s."timestamp" AT TIME ZONE 'UTC'
                   AND o.raised_at <= s."timestamp" AT TIME ZONE 'UTC' + INTERVAL 24 HOUR) AS matched
  FROM silver_readings AS s, (VALUES (2e-1), (3e-1), (4e-1), (5e-1), (6e-1)) AS t(threshold_m)
  UNION ALL
  SELECT t.threshold_m, o.site_id, 'order',
         EXISTS (SELECT 1 FROM silver_readings AS s
                 WHERE s.site_id = o.site_id AND s.level_change_m > t.threshold_m
                   AND s.pump_status = 'ON' AND s.level_m > 2e0
                   AND o.raised_at >= s."timestamp" AT TIME ZONE 'UTC'
                   AND o.raised_at <= s."timestamp" AT TIME ZONE 'UTC' + INTERVAL 24 HOUR)
  FROM work_orders AS o, (VALUES (2e-1), (3e-1), (4e-1), (5e-1), (6e-1)) AS t(threshold_m)
  WHERE o.work_type = 'PUMP_FAILURE') AS e
LEFT JOIN asset_classes AS a ON a.asset_prefix = regexp_extract(e.site_id, '^[A-Za-z]*')
GROUP BY threshold_m, asset_type
