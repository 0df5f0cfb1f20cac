-- The last delivered row of each flight.
-- uses: flight_moments
SELECT *
FROM flight_moments
WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND flight_date IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY airline, flight_number, flight_date)
