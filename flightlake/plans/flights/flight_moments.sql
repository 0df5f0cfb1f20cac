-- Each flight with its route's airports, its four wall-clock moments and its delays in minutes.
SELECT f.id, f.route_id, r.departure_airport AS origin, r.arrival_airport AS destination,
       marketing_carrier_airline_id AS airline, marketing_carrier_flight_number AS flight_number,
       departure_schedule_date AS flight_date, arrival_schedule_date, equipment_aircraft_code AS aircraft_code,
       list_transform(
           [{'day': departure_schedule_date, 'time': departure_schedule_time},
            {'day': real_departure_schedule_date, 'time': real_departure_schedule_time},
            {'day': arrival_schedule_date, 'time': arrival_schedule_time},
            {'day': real_arrival_schedule_date, 'time': real_arrival_schedule_time}],
           lambda m: CASE WHEN regexp_full_match(m.time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                          THEN m.day + TRY_CAST(m.time AS TIME) END) AS moments,
       moments[1] AS scheduled_departure, moments[2] AS real_departure,
       moments[3] AS scheduled_arrival, moments[4] AS real_arrival,
       date_diff('second', scheduled_departure, real_departure) / 60 AS departure_delay,
       date_diff('second', scheduled_arrival, real_arrival) / 60 AS arrival_delay
FROM flights f LEFT JOIN routes r ON r.id = f.route_id
