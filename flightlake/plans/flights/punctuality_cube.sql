-- uses: flight_moments
SELECT grouping(airline, aircraft_code, month_start)::INT AS rolled_up, airline, aircraft_code, month_start,
       count(*) AS flights, count(arrival_delay) AS measured, count(*) FILTER (arrival_delay >= 15) AS late,
       avg(arrival_delay) AS mean_delay
FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month_start FROM flight_moments)
GROUP BY CUBE (airline, aircraft_code, month_start)
HAVING count(*) > 0
