WITH cells AS (
    SELECT 'countries' AS table_name, code AS row_key,
           unnest([('code', code, 10), ('name', name, 100)]) AS cell
    FROM countries
    UNION ALL
    SELECT 'cities', city_code,
           unnest([('city_code', city_code, 10), ('name', name, 100), ('country_code', country_code, 10)])
    FROM cities
    UNION ALL
    SELECT 'airports', iata_code,
           unnest([('iata_code', iata_code, 10), ('name', name, 255), ('city_code', city_code, 10),
                   ('country_code', country_code, 10), ('timezone', timezone, 100),
                   ('utc_offset', utc_offset, 10), ('location_type', location_type, 80)])
    FROM airports
    UNION ALL
    SELECT 'airlines', airline_code,
           unnest([('airline_code', airline_code, 10), ('airline_name', airline_name, 255),
                   ('airline_code_icao', airline_code_icao, 10)])
    FROM airlines
    UNION ALL
    SELECT 'aircrafts', aircraft_code,
           unnest([('aircraft_code', aircraft_code, 10), ('airline_equip_code', airline_equip_code, 10),
                   ('model', model, 100)])
    FROM aircrafts
    UNION ALL
    SELECT 'routes', id::VARCHAR,
           unnest([('departure_airport', departure_airport, 10), ('arrival_airport', arrival_airport, 10)])
    FROM routes
    UNION ALL
    SELECT 'delay_stats', id::VARCHAR,
           unnest([('carrier', carrier, 10), ('carrier_name', carrier_name, 100), ('airport', airport, 10),
                   ('airport_name', airport_name, 100)])
    FROM delay_stats
    UNION ALL
    SELECT 'flights', id::VARCHAR,
           unnest([('total_journey_duration', total_journey_duration, 15), ('route_sens', route_sens, 5),
                   ('departure_terminal', departure_terminal, 10), ('arrival_terminal', arrival_terminal, 10),
                   ('marketing_carrier_airline_id', marketing_carrier_airline_id, 10),
                   ('marketing_carrier_flight_number', marketing_carrier_flight_number, 10),
                   ('equipment_aircraft_code', equipment_aircraft_code, 10),
                   ('departure_schedule_time', departure_schedule_time, NULL),
                   ('arrival_schedule_time', arrival_schedule_time, NULL),
                   ('real_departure_schedule_time', real_departure_schedule_time, NULL),
                   ('real_arrival_schedule_time', real_arrival_schedule_time, NULL)])
    FROM flights
)
SELECT table_name, row_key, cell[1] AS column_name,
       CASE WHEN cell[3] IS NULL THEN 'bad_time' ELSE 'too_long' END AS rule,
       length(cell[2])::INT AS value_length
FROM cells
WHERE length(cell[2]) > cell[3]
   OR cell[3] IS NULL AND NOT regexp_full_match(cell[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
