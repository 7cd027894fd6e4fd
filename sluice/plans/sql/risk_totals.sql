-- Totals of the hourly risk table for the network, each asset type and each site, by day and overall.
-- uses: hourly_risk, dim_site
SELECT l.level, CASE WHEN l.level <> 'network' THEN asset_type END AS asset_type,
       CASE WHEN l.level = 'site' THEN site_id END AS site_id,
       CASE WHEN d.daily THEN hour_start::DATE END AS reading_date,
       sum(readings)::BIGINT AS readings, sum(failures)::BIGINT AS failures, sum(rises)::BIGINT AS rises,
       sum(high_readings)::BIGINT AS high_readings, count(DISTINCT site_id) AS sites,
       count(DISTINCT site_id) FILTER (WHERE risk_score >= 50) AS red_sites, max(risk_score) AS peak_risk_score
FROM hourly_risk JOIN dim_site USING (site_id),
     (VALUES ('network'), ('asset_type'), ('site')) AS l(level), (VALUES (true), (false)) AS d(daily)
GROUP BY 1, 2, 3, 4, d.daily
