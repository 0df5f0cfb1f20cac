-- uses: flight_moments
WITH RECURSIVE links AS (
    SELECT DISTINCT airline, unnest([origin, destination]) AS airport, unnest([destination, origin]) AS other
    FROM flight_moments
    WHERE airline IS NOT NULL AND origin <> destination
), reached AS (
    SELECT airline, airport, airport AS other FROM links
    UNION
    SELECT r.airline, r.airport, l.other FROM reached r JOIN links l ON l.airline = r.airline AND l.airport = r.other
)
SELECT airline, airport, min(other) AS component, count(*) AS component_size FROM reached GROUP BY ALL
