-- uses: weather_readings
SELECT min(doc_id) AS doc_id, airport, "timestamp", timezone('UTC', "timestamp")::DATE AS utc_date,
       count(*) AS copies
FROM weather_readings
GROUP BY airport, "timestamp", valid_until, has_weather, temperature, wind_speed, visibility, conditions
