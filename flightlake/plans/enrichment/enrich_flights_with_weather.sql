-- uses: flight_instants, weather_timeline
SELECT f.id, f.origin, f.scheduled_departure_utc AS departure_utc,
       w.doc_id, w.temperature, w.wind_speed, w.visibility, w.conditions
FROM flight_instants f
LEFT JOIN weather_timeline w
       ON w.airport = f.origin
      AND f.scheduled_departure_utc >= w.timestamp AND f.scheduled_departure_utc < w.in_force_until
