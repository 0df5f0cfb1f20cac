-- uses: newest_flight_versions
SELECT f.id, count(p.arrival_delay) AS prior_flights, avg((p.arrival_delay >= 15)::INT) AS prior_late_share,
       avg(p.arrival_delay) AS prior_mean_delay, arg_max(p.arrival_delay, p.flight_date) AS last_delay
FROM newest_flight_versions f
LEFT JOIN newest_flight_versions p
       ON p.airline = f.airline AND p.flight_number = f.flight_number
      AND p.flight_date BETWEEN f.flight_date - 28 AND f.flight_date - 1
GROUP BY ALL
