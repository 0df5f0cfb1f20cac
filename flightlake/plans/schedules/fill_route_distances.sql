-- uses: airport_distances
SELECT id, if(r.distance = 0, coalesce(round(km)::INT, 0), r.distance) AS distance,
       CASE WHEN r.distance <> 0 THEN 'kept' WHEN km IS NULL THEN 'unknown' ELSE 'filled' END AS action
FROM routes r LEFT JOIN airport_distances ON origin = departure_airport AND destination = arrival_airport
