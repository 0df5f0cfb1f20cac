WITH keyed (table_name, kind, column_name, parent, value) AS (
    SELECT 'countries', 'primary', 'code', NULL, list(code) FROM countries
    UNION ALL SELECT 'cities', 'primary', 'city_code', NULL, list(city_code) FROM cities
    UNION ALL SELECT 'cities', 'foreign', 'country_code', 'countries', list(country_code) FROM cities
    UNION ALL SELECT 'airports', 'primary', 'iata_code', NULL, list(iata_code) FROM airports
    UNION ALL SELECT 'airports', 'foreign', 'city_code', 'cities', list(city_code) FROM airports
    UNION ALL SELECT 'airports', 'foreign', 'country_code', 'countries', list(country_code) FROM airports
    UNION ALL SELECT 'airlines', 'primary', 'airline_code', NULL, list(airline_code) FROM airlines
    UNION ALL SELECT 'aircrafts', 'primary', 'aircraft_code', NULL, list(aircraft_code) FROM aircrafts
    UNION ALL SELECT 'routes', 'primary', 'id', NULL, list(id::VARCHAR) FROM routes
    UNION ALL SELECT 'routes', 'foreign', 'departure_airport', 'airports', list(departure_airport) FROM routes
    UNION ALL SELECT 'routes', 'foreign', 'arrival_airport', 'airports', list(arrival_airport) FROM routes
    UNION ALL SELECT 'delay_stats', 'primary', 'id', NULL, list(id::VARCHAR) FROM delay_stats
    UNION ALL SELECT 'historical_flights', 'primary', 'id', NULL, range(count(*))::VARCHAR[] FROM delay_stats
    UNION ALL SELECT 'historical_flights', 'foreign', 'bts_flight_history_id', 'delay_stats', list(id::VARCHAR)
              FROM delay_stats
    UNION ALL SELECT 'flight_history', 'primary', 'id', NULL, list(id::VARCHAR) FROM flights
    UNION ALL SELECT 'flight_history', 'foreign', 'route_id', 'routes', list(route_id::VARCHAR) FROM flights
    UNION ALL SELECT 'flight_history', 'foreign', 'marketing_carrier_airline_id', 'airlines',
                     list(marketing_carrier_airline_id) FROM flights
    UNION ALL SELECT 'flight_history', 'foreign', 'equipment_aircraft_code', 'aircrafts',
                     list(equipment_aircraft_code) FROM flights
    UNION ALL SELECT 'flight_history', 'unique', '*', NULL,
                     list(hex(marketing_carrier_airline_id) || '/' || hex(marketing_carrier_flight_number) || '/'
                          || departure_schedule_date) FROM flights
), cells AS (SELECT * REPLACE (unnest(value) AS value), 1 AS one FROM keyed),
known AS (SELECT DISTINCT table_name AS parent, value, true AS is_known FROM cells WHERE kind = 'primary')
SELECT table_name, kind, column_name, count(one) AS row_count, count(one) - count(c.value) AS null_rows,
       count(DISTINCT c.value) AS distinct_keys,
       CASE kind WHEN 'primary' THEN row_count - distinct_keys
                 WHEN 'unique' THEN count(c.value) - distinct_keys
                 ELSE count(c.value) - count(is_known) END AS violations
FROM keyed LEFT JOIN (SELECT * FROM cells LEFT JOIN known USING (parent, value)) c USING (table_name, kind, column_name)
GROUP BY table_name, kind, column_name
