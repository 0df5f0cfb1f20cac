-- uses: upsert_flight_status, newest_delay_stats
SELECT f.*, arr_flights AS published_flights, CASE WHEN arrived > 0 THEN arr_del15 / arrived END AS published_late_share
FROM (SELECT year(flight_date)::INT AS year, month(flight_date)::INT AS month, airline AS carrier,
             arrival_airport AS airport, count(*) AS flights,
             avg((date_diff('second', scheduled_arrival, real_arrival) >= 900)::INT) AS late_share
      FROM upsert_flight_status JOIN routes ON routes.id = route_id
      WHERE arrival_airport IS NOT NULL
      GROUP BY ALL) f
LEFT JOIN (SELECT *, arr_flights::BIGINT - coalesce(arr_cancelled, 0) - coalesce(arr_diverted, 0) AS arrived
           FROM newest_delay_stats) USING (year, month, carrier, airport)
