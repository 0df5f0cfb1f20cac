-- uses: enrich_flights_with_weather
SELECT * EXCLUDE (origin, conditions) FROM enrich_flights_with_weather
