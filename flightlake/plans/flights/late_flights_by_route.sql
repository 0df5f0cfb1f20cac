-- The exact counts of which the frequent ones are estimated.
-- uses: flight_moments
SELECT airline, route_id, count(*) AS late_flights
FROM flight_moments
WHERE airline IS NOT NULL AND route_id IS NOT NULL AND arrival_delay >= 15
GROUP BY ALL
