-- uses: airport_sightings
WITH compared AS (
    SELECT *, to_json((name, city_code, country_code, latitude, longitude, timezone))::VARCHAR AS content,
           content IS DISTINCT FROM lag(content) OVER in_time AS changed,
           row_number() OVER in_time AS sighting, count(*) OVER (PARTITION BY iata_code) AS last_sighting
    FROM airport_sightings
    WINDOW in_time AS (PARTITION BY iata_code ORDER BY fetched_at, run_id)
)
SELECT iata_code, (row_number() OVER in_time)::INT AS version,
       name, city_code, country_code, latitude, longitude, timezone,
       fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to,
       coalesce(lead(sighting) OVER in_time, last_sighting + 1) - sighting AS sightings
FROM compared
WHERE changed
WINDOW in_time AS (PARTITION BY iata_code ORDER BY sighting)
