-- Site dimension: stable MD5-based key, letter prefix and asset type.
-- uses: silver_readings
SELECT ('0x' || substr(md5(s.site_id), 1, 15))::BIGINT AS site_key, s.site_id,
       regexp_extract(s.site_id, '^[A-Za-z]*') AS asset_prefix, a.asset_type
FROM (SELECT DISTINCT site_id FROM silver_readings) AS s
LEFT JOIN asset_classes AS a ON a.asset_prefix = regexp_extract(s.site_id, '^[A-Za-z]*')
