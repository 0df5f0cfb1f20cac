-- The great-circle distance between any two located airports, on a sphere of radius 6,371 km.
-- uses: located_airports
SELECT a.iata_code AS origin, b.iata_code AS destination,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
FROM located_airports a, located_airports b
