WITH RECURSIVE links AS (
    SELECT DISTINCT departure_airport AS origin, arrival_airport AS destination
    FROM routes
    WHERE departure_airport <> arrival_airport
), reached (origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1, destination FROM links
    UNION ALL
    SELECT r.origin, l.destination, r.legs + 1, min(r.first_stop)
    FROM reached r
    JOIN links l ON l.origin = r.destination
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.destination = l.destination
    WHERE l.destination <> r.origin
    GROUP BY ALL
)
SELECT * FROM reached
