-- Flags raised on a fixed ramp planted at positions 10..14 of each site's clean readings.
-- uses: clean_readings
SELECT site_id, min("timestamp") FILTER (WHERE pos = 10) AS ramp_start,
       count(*) FILTER (WHERE pos BETWEEN 10 AND 14 AND rapid)::BIGINT AS rises_in_ramp,
       count(*) FILTER (WHERE pos BETWEEN 10 AND 14 AND rapid AND st = 'ON' AND lvl > 2e0)::BIGINT
           AS failures_in_ramp,
       count(*) FILTER (WHERE pos BETWEEN 10 AND 14 AND rapid AND st = 'ON' AND lvl > 2e0) > 0 AS detected
FROM (
    SELECT *, COALESCE(round((lvl - lag(lvl) OVER (PARTITION BY site_id ORDER BY "timestamp"))
                             ::VARCHAR::DECIMAL(38, 24), 3)::DOUBLE > 4e-1, false) AS rapid
    FROM (
        SELECT site_id, "timestamp", pos,
               CASE WHEN raw_lvl > 2e0 THEN 'ON' ELSE 'AUTO' END AS st,
               round_even(raw_lvl::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS lvl
        FROM (
            SELECT site_id, "timestamp", pos,
                   CASE WHEN pos BETWEEN 10 AND 14 THEN level_m + (2e-1 + (pos - 10) * 25e-2)
                        ELSE level_m END AS raw_lvl
            FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY "timestamp") - 1 AS pos,
                         count(*) OVER (PARTITION BY site_id) AS n
                  FROM clean_readings) AS h
            WHERE n >= 15 AND pos < 15
        ) AS p
    ) AS r
) AS f
GROUP BY site_id
