-- Every calendar day between the first and last reading date.
-- uses: silver_readings
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key, d::DATE AS calendar_date,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day_of_month,
       isodow(d)::INTEGER AS iso_day_of_week
FROM (SELECT unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY)) AS d
      FROM silver_readings) AS g
