WITH pointers (table_name, row_key, column_name, missing_value, parent) AS (
    SELECT 'cities', city_code, 'country_code', country_code, 'countries' FROM cities
    UNION ALL SELECT 'airports', iata_code, 'country_code', country_code, 'countries' FROM airports
    UNION ALL SELECT 'airports', iata_code, 'city_code', city_code, 'cities' FROM airports
    UNION ALL SELECT 'routes', id::VARCHAR, 'departure_airport', departure_airport, 'airports' FROM routes
    UNION ALL SELECT 'routes', id::VARCHAR, 'arrival_airport', arrival_airport, 'airports' FROM routes
    UNION ALL SELECT 'flights', id::VARCHAR, 'route_id', route_id::VARCHAR, 'routes' FROM flights
    UNION ALL SELECT 'flights', id::VARCHAR, 'marketing_carrier_airline_id', marketing_carrier_airline_id,
                     'airlines' FROM flights
    UNION ALL SELECT 'flights', id::VARCHAR, 'equipment_aircraft_code', equipment_aircraft_code,
                     'aircrafts' FROM flights
), targets (parent, missing_value) AS (
    SELECT 'countries', code FROM countries
    UNION ALL SELECT 'cities', city_code FROM cities
    UNION ALL SELECT 'airports', iata_code FROM airports
    UNION ALL SELECT 'routes', id::VARCHAR FROM routes
    UNION ALL SELECT 'airlines', airline_code FROM airlines
    UNION ALL SELECT 'aircrafts', aircraft_code FROM aircrafts
)
SELECT table_name, row_key, column_name, missing_value
FROM pointers ANTI JOIN targets USING (parent, missing_value)
WHERE missing_value IS NOT NULL
