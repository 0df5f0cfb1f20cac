-- uses: enrich_flights_with_weather, airport_distances
SELECT f.id, w.airport AS weather_airport, w.km AS distance_km, w.doc_id, w.temperature, w.visibility
FROM enrich_flights_with_weather f
LEFT JOIN (SELECT * FROM airport_distances JOIN weather_timeline ON airport = destination
           WHERE origin <> destination AND km <= 150) w
       ON w.origin = f.origin AND f.departure_utc >= w.timestamp AND f.departure_utc < w.in_force_until
WHERE f.departure_utc IS NOT NULL AND f.doc_id IS NULL
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY w.km, w.airport) = 1
