SELECT iata_code, latitude AS lat, longitude AS lon
FROM airports
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
