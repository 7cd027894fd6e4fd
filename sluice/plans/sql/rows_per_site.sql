-- Landed rows per site id as written, null first.
SELECT site_id, count(*)::BIGINT AS "count" FROM scada_readings
GROUP BY site_id ORDER BY site_id NULLS FIRST
