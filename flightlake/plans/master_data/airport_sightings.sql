-- Each run's first valid record of each airport.
-- uses: well_formed_records
SELECT code AS iata_code, name, city_code, country_code,
       TRY_CAST((record -> '$.Position.Coordinate.Latitude')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST((record -> '$.Position.Coordinate.Longitude')::VARCHAR AS DOUBLE) AS longitude,
       texts['TimeZoneId'] AS timezone, texts['UtcOffset'] AS utc_offset, run_id, fetched_at, arrival
FROM well_formed_records
WHERE endpoint = 'airports' AND city_code IN (SELECT city_code FROM cities)
  AND country_code IN (SELECT code FROM countries)
QUALIFY arrival = min(arrival) OVER (PARTITION BY code, run_id)
