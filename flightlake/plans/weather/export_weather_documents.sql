-- uses: weather_readings
SELECT * FROM weather_readings
