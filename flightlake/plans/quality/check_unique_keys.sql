WITH keyed AS (
    SELECT 'flights' AS table_name, id,
           [marketing_carrier_airline_id, marketing_carrier_flight_number, departure_schedule_date::VARCHAR] AS parts
    FROM flights
    UNION ALL
    SELECT 'routes', id, [departure_airport, arrival_airport] FROM routes
    UNION ALL
    SELECT 'delay_stats', id, [year::VARCHAR, month::VARCHAR, carrier, airport] FROM delay_stats
)
SELECT table_name, id, min(id) OVER same_key AS first_id, count(*) OVER same_key AS copies
FROM keyed
WHERE list_count(parts) = len(parts)
WINDOW same_key AS (PARTITION BY table_name, parts)
QUALIFY id > first_id
