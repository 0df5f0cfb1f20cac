-- uses: weather_readings
SELECT doc_id, airport, "timestamp", temperature, median(temperature) OVER airport_week AS week_median
FROM weather_readings
WHERE airport IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
WINDOW airport_week AS (PARTITION BY airport, date_trunc('week', timezone('UTC', "timestamp")))
QUALIFY count(*) OVER airport_week >= 5 AND abs(temperature - week_median) > 30
