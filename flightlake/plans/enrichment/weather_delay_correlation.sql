-- uses: flight_moments, enrich_flights_with_weather
SELECT origin, reading, count(*) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
FROM (SELECT f.origin, unnest(['temperature', 'wind_speed', 'visibility']) AS reading,
             unnest([temperature, wind_speed, visibility]) AS x, departure_delay AS y
      FROM flight_moments f JOIN enrich_flights_with_weather USING (id))
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY origin, reading
HAVING count(*) >= 30
