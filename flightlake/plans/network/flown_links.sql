-- The weighted links on which airports are ranked.
-- uses: flight_moments
SELECT origin, destination, count(*) AS weight FROM flight_moments WHERE origin <> destination GROUP BY ALL
