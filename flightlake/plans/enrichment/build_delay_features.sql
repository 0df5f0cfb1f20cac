-- uses: flight_moments, enrich_flights_with_weather
SELECT f.id, f.origin, f.destination, a.country_code AS origin_country, airline_name, model AS aircraft_model,
       hour(scheduled_departure)::INT AS dep_hour, isodow(scheduled_departure)::INT AS dep_weekday,
       temperature, wind_speed, visibility, conditions,
       s.* EXCLUDE (carrier, airport, year, month), arrival_delay >= 15 AS is_late
FROM flight_moments f
JOIN enrich_flights_with_weather w ON w.id = f.id
LEFT JOIN airports a ON a.iata_code = f.origin
LEFT JOIN airlines ON airlines.airline_code = f.airline
LEFT JOIN aircrafts ON aircrafts.aircraft_code = f.aircraft_code
LEFT JOIN (
    SELECT carrier, airport, year, month,
           sum(arr_del15) / nullif(greatest(sum(arr_flights), 0), 0) AS prev_delay_rate,
           sum(arr_cancelled) / nullif(greatest(sum(arr_flights), 0), 0) AS prev_cancel_rate,
           sum(arr_diverted) / nullif(greatest(sum(arr_flights), 0), 0) AS prev_divert_rate,
           sum(carrier_delay) / nullif(greatest(sum(arr_delay), 0), 0) AS prev_carrier_share,
           sum(weather_delay) / nullif(greatest(sum(arr_delay), 0), 0) AS prev_weather_share,
           sum(nas_delay) / nullif(greatest(sum(arr_delay), 0), 0) AS prev_nas_share,
           sum(security_delay) / nullif(greatest(sum(arr_delay), 0), 0) AS prev_security_share,
           sum(late_aircraft_delay) / nullif(greatest(sum(arr_delay), 0), 0) AS prev_late_aircraft_share
    FROM delay_stats
    GROUP BY ALL
) s ON s.carrier = f.airline AND s.airport = f.destination
   AND s.year = year(f.flight_date - INTERVAL 1 MONTH) AND s.month = month(f.flight_date - INTERVAL 1 MONTH)
