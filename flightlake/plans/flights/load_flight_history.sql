-- uses: flight_moments, check_column_rules, check_foreign_keys
SELECT id, airline, flight_number, flight_date, route_id,
       date_diff('second', scheduled_departure, real_departure) AS departure_delay_seconds,
       date_diff('second', scheduled_arrival, real_arrival) AS arrival_delay_seconds
FROM flight_moments
WHERE id::VARCHAR NOT IN (SELECT row_key FROM check_column_rules WHERE table_name = 'flights')
  AND id::VARCHAR NOT IN (SELECT row_key FROM check_foreign_keys WHERE table_name = 'flights')
QUALIFY airline IS NULL OR flight_number IS NULL OR flight_date IS NULL
     OR id = min(id) OVER (PARTITION BY airline, flight_number, flight_date)
