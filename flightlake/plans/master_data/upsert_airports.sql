-- uses: airport_sightings
WITH stored AS (
    SELECT * REPLACE (nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude) FROM airports
), newest AS (
    SELECT * EXCLUDE (run_id, fetched_at, arrival)
    FROM airport_sightings
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY fetched_at DESC, run_id DESC) = 1
), changed AS (
    SELECT * FROM newest EXCEPT SELECT * EXCLUDE (location_type) FROM stored
)
SELECT n.*, s.location_type,
       CASE WHEN s.iata_code IS NULL THEN 'inserted'
            WHEN n.iata_code IN (SELECT iata_code FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM newest n LEFT JOIN stored s ON s.iata_code = n.iata_code
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN newest USING (iata_code)
