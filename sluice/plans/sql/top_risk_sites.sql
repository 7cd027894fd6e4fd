-- The ten sites with the highest peak hourly risk.
-- uses: site_risk
SELECT row_number() OVER (ORDER BY peak_risk_score DESC, site_id)::INTEGER AS rank,
       site_id, peak_risk_score, peak_hour, risk_band
FROM site_risk ORDER BY peak_risk_score DESC, site_id LIMIT 10
