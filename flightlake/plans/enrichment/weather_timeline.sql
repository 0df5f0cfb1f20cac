-- Each document with the end of its time in force: its expiry, or the airport's next document if earlier.
-- uses: weather_readings
SELECT *, least(coalesce(valid_until, "timestamp"),
                lead("timestamp") OVER (PARTITION BY airport ORDER BY "timestamp", doc_id)) AS in_force_until
FROM weather_readings
WHERE airport IS NOT NULL AND "timestamp" IS NOT NULL
