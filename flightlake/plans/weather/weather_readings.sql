-- The documents with their readings as columns and NaN as null.
SELECT doc_id, airport, "timestamp", valid_until, weather IS NOT NULL AS has_weather,
       nullif(weather.temperature, 'NaN') AS temperature, nullif(weather.wind_speed, 'NaN') AS wind_speed,
       weather.visibility AS visibility, weather.conditions AS conditions
FROM weather_docs
