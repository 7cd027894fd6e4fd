-- Rows of each operations report.
-- uses: rapid_rise_events, rapid_rise_by_site, pump_failure_events, pump_failures_by_site, site_risk, daily_trend
SELECT 'rapid_rise_events' AS table_name, count(*) AS rows FROM rapid_rise_events
UNION ALL SELECT 'rapid_rise_by_site', count(*) FROM rapid_rise_by_site
UNION ALL SELECT 'pump_failure_events', count(*) FROM pump_failure_events
UNION ALL SELECT 'pump_failures_by_site', count(*) FROM pump_failures_by_site
UNION ALL SELECT 'silver_validation_totals', 1
UNION ALL SELECT 'site_risk', count(*) FROM site_risk
UNION ALL SELECT 'daily_trend', count(*) FROM daily_trend
