SELECT f.flight_number, 'https://tracker.example/flights/' || lower(f.flight_number) AS url, last_flight_date,
       count(DISTINCT page_id) AS pages, max(fetched_at) AS last_scraped_at
FROM (SELECT upper(marketing_carrier_airline_id || marketing_carrier_flight_number) AS flight_number,
             max(departure_schedule_date) AS last_flight_date
      FROM flights
      WHERE marketing_carrier_airline_id <> '' AND marketing_carrier_flight_number <> ''
      GROUP BY ALL) f
LEFT JOIN history_pages p ON upper(p.flight_number) = f.flight_number
GROUP BY f.flight_number, last_flight_date
