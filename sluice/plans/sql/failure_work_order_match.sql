-- Pump-failure work orders matched to possible failures flagged in the 24 hours before.
-- uses: silver_readings
SELECT o.order_id, o.site_id, o.raised_at, min(s."timestamp") IS NOT NULL AS detected,
       min(s."timestamp") AS first_detection_at,
       (floor(epoch(o.raised_at)) - floor(epoch(min(s."timestamp")))) / 60.0 AS lead_minutes
FROM work_orders AS o
LEFT JOIN silver_readings AS s
  ON s.site_id = o.site_id AND s.possible_pump_failure_flag
 AND (s."timestamp" AT TIME ZONE 'UTC') >= o.raised_at - INTERVAL 24 HOUR
 AND (s."timestamp" AT TIME ZONE 'UTC') <= o.raised_at
WHERE o.work_type = 'PUMP_FAILURE'
GROUP BY o.order_id, o.site_id, o.raised_at
