-- uses: airport_sightings
SELECT * EXCLUDE (run_id, fetched_at, arrival), NULL::VARCHAR AS location_type
FROM airport_sightings
WHERE iata_code NOT IN (SELECT iata_code FROM airports)
QUALIFY arrival = min(arrival) OVER (PARTITION BY iata_code)
