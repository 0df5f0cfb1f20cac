-- uses: located_airports, weather_readings
SELECT iata_code, doc_id, "timestamp", temperature, wind_speed, visibility, conditions,
       coalesce(valid_until <= TIMESTAMPTZ '2025-05-20 00:00:00+00', true) AS needs_poll
FROM located_airports a
LEFT JOIN weather_readings w ON w.airport = a.iata_code AND w.timestamp <= TIMESTAMPTZ '2025-05-20 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY "timestamp" DESC, doc_id DESC) = 1
