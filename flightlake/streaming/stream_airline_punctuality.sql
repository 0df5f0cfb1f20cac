-- uses: newest_flight_versions
SELECT airline, flight_date, count(*) AS flights, count(arrival_delay) AS measured,
       count(*) FILTER (arrival_delay >= 15) AS late, avg(arrival_delay) AS mean_delay
FROM newest_flight_versions
GROUP BY ALL
