-- uses: airport_distances
WITH RECURSIVE links AS (
    SELECT * FROM airport_distances
    SEMI JOIN routes ON origin = departure_airport AND destination = arrival_airport
    WHERE origin <> destination
), reached (origin, destination, path_km) USING KEY (origin, destination) AS (
    SELECT * FROM links
    UNION ALL
    SELECT r.origin, l.destination, min(r.path_km + l.km)
    FROM reached r
    JOIN links l ON l.origin = r.destination
    LEFT JOIN recurring.reached known ON known.origin = r.origin AND known.destination = l.destination
    WHERE l.destination <> r.origin AND (known.path_km IS NULL OR r.path_km + l.km < known.path_km)
    GROUP BY ALL
)
SELECT origin, destination, path_km, km AS direct_km FROM reached JOIN airport_distances USING (origin, destination)
