-- uses: flight_moments
SELECT airline, flight_number, flight_date, min(id) AS first_id, max(id) AS last_id, count(*) AS versions,
       last(route_id ORDER BY id) AS route_id,
       last(aircraft_code ORDER BY id) AS aircraft_code,
       last(scheduled_departure ORDER BY id) AS scheduled_departure,
       last(scheduled_arrival ORDER BY id) AS scheduled_arrival,
       last(real_departure ORDER BY id) FILTER (real_departure IS NOT NULL) AS real_departure,
       last(real_arrival ORDER BY id) FILTER (real_arrival IS NOT NULL) AS real_arrival
FROM flight_moments
WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
