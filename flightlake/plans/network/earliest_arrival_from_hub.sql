-- uses: flight_instants
WITH RECURSIVE legs AS (
    SELECT origin, destination, scheduled_departure_utc AS leaves, scheduled_arrival_utc AS arrives
    FROM flight_instants
    WHERE scheduled_arrival_utc > scheduled_departure_utc
), busiest AS (
    SELECT origin AS hub FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), reached (start_date, airport, earliest_arrival) USING KEY (start_date, airport) AS (
    SELECT timezone('UTC', leaves)::DATE, destination, min(arrives) FROM legs JOIN busiest ON origin = hub GROUP BY ALL
    UNION ALL
    SELECT r.start_date, l.destination, min(l.arrives)
    FROM reached r
    JOIN legs l ON l.origin = r.airport AND l.leaves >= r.earliest_arrival + INTERVAL 45 MINUTE
    LEFT JOIN recurring.reached known ON known.start_date = r.start_date AND known.airport = l.destination
    WHERE known.earliest_arrival IS NULL OR l.arrives < known.earliest_arrival
    GROUP BY ALL
)
SELECT start_date, airport, hub, earliest_arrival FROM reached JOIN busiest ON airport <> hub
