-- uses: flight_moments
SELECT a.destination AS airport, a.arrival_schedule_date AS arrival_date,
       count(DISTINCT a.id) AS inbound_flights, count(*) AS connections,
       count(*) FILTER (a.real_arrival > b.scheduled_departure - INTERVAL 30 MINUTE) AS broken
FROM flight_moments a
JOIN flight_moments b
  ON b.airline = a.airline AND b.origin = a.destination AND b.id <> a.id
 AND b.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 45 MINUTE
                               AND a.scheduled_arrival + INTERVAL 180 MINUTE
GROUP BY ALL
