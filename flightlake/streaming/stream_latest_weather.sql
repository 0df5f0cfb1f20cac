-- uses: weather_readings
SELECT airport, doc_id, "timestamp", valid_until, temperature, wind_speed, visibility, conditions,
       count(*) OVER (PARTITION BY airport) AS documents
FROM weather_readings
WHERE airport IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY "timestamp" DESC, doc_id DESC) = 1
