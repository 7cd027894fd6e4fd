-- Per site: peak hourly score, earliest hour reaching it, colour band.
-- uses: hourly_risk
SELECT site_id, max(risk_score) AS peak_risk_score,
       arg_min(hour_start, (-risk_score, hour_start)) AS peak_hour,
       CASE WHEN max(risk_score) >= 50 THEN 'RED' WHEN max(risk_score) >= 20 THEN 'AMBER'
            ELSE 'GREEN' END AS risk_band
FROM hourly_risk GROUP BY site_id
