-- The exact counts that the sketches estimate.
-- uses: flight_moments
WITH served AS (
    SELECT origin, flight_date, (airline, flight_number) AS service
    FROM flight_moments
    WHERE origin IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND flight_date IS NOT NULL
)
SELECT d.origin, d.flight_date, count(*) FILTER (s.flight_date = d.flight_date) AS flights,
       count(DISTINCT service) FILTER (s.flight_date = d.flight_date) AS services_day,
       count(DISTINCT service) AS services_28d
FROM (SELECT DISTINCT origin, flight_date FROM served) d
JOIN served s ON s.origin = d.origin AND s.flight_date BETWEEN d.flight_date - 27 AND d.flight_date
GROUP BY ALL
