-- uses: weather_readings
SELECT airport, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour_start,
       count(*) AS documents, avg(temperature) AS mean_temperature, max(wind_speed) AS max_wind_speed,
       min(visibility) AS min_visibility
FROM weather_readings
WHERE airport IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
