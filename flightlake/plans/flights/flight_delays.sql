-- uses: flight_moments
SELECT id, departure_delay AS departure_delay_minutes, arrival_delay AS arrival_delay_minutes,
       arrival_delay >= 15 AS is_late
FROM flight_moments
