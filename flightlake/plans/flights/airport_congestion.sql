-- uses: flight_moments
SELECT id, origin,
       (SELECT count(*) FROM flight_moments o
        WHERE o.origin = f.origin AND o.id <> f.id
          AND o.scheduled_departure BETWEEN f.scheduled_departure - INTERVAL 30 MINUTE
                                        AND f.scheduled_departure + INTERVAL 30 MINUTE) AS nearby_departures,
       (SELECT count(*) FROM flight_moments o
        WHERE o.destination = f.origin
          AND o.scheduled_arrival BETWEEN f.scheduled_departure - INTERVAL 30 MINUTE
                                      AND f.scheduled_departure + INTERVAL 30 MINUTE) AS nearby_arrivals
FROM flight_moments f
WHERE origin IS NOT NULL AND scheduled_departure IS NOT NULL
