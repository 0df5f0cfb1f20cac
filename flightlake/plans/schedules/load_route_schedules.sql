-- uses: schedule_entries
SELECT * EXCLUDE (fetched_at, flight_date) FROM schedule_entries
