SELECT f.id, route_id, departure_airport AS origin, arrival_airport AS destination,
       departure_schedule_date AS flight_date, marketing_carrier_airline_id AS airline,
       equipment_aircraft_code AS aircraft_code
FROM flights f JOIN routes r ON r.id = f.route_id
WHERE important AND departure_schedule_date BETWEEN DATE '2025-05-28' AND DATE '2025-06-03'
