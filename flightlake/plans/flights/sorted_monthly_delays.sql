-- The exact delays whose percentiles are estimated.
-- uses: flight_moments
SELECT destination, date_trunc('month', arrival_schedule_date)::DATE AS month_start,
       list(arrival_delay ORDER BY arrival_delay) AS delays
FROM flight_moments
WHERE destination IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY ALL
