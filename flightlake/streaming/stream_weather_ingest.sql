-- uses: ingest_weather
SELECT * FROM ingest_weather
