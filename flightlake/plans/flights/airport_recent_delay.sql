-- uses: flight_moments
SELECT f.id, f.origin, count(o.departure_delay) AS recent_departures,
       count(*) FILTER (o.departure_delay >= 15) AS recent_delayed, avg(o.departure_delay) AS recent_mean_delay
FROM flight_moments f
LEFT JOIN flight_moments o
       ON o.origin = f.origin
      AND o.real_departure >= f.scheduled_departure - INTERVAL 180 MINUTE
      AND o.real_departure < f.scheduled_departure - INTERVAL 60 MINUTE
WHERE f.origin IS NOT NULL AND f.scheduled_departure IS NOT NULL
GROUP BY ALL
