-- The routes that the schedules add, without their serial id.
-- uses: schedule_entries
SELECT DISTINCT departure_airport, arrival_airport, 0 AS distance, false AS important
FROM schedule_entries ANTI JOIN routes USING (departure_airport, arrival_airport)
WHERE departure_airport IN (SELECT iata_code FROM airports)
  AND arrival_airport IN (SELECT iata_code FROM airports)
