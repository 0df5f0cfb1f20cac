-- The newest row of each month, carrier and airport.
SELECT *
FROM delay_stats
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND carrier IS NOT NULL AND airport IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY year, month, carrier, airport)
