-- uses: flight_moments
SELECT origin, destination, count(*) AS flights, count(arrival_delay) AS measured,
       avg((arrival_delay >= 15)::INT) AS late_share, avg(arrival_delay) AS mean_delay,
       quantile_cont(arrival_delay, 0.5) AS median_delay, quantile_cont(arrival_delay, 0.9) AS p90_delay
FROM flight_moments
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
