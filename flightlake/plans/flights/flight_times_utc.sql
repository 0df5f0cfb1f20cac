-- uses: flight_instants
SELECT id, scheduled_departure_utc, real_departure_utc, scheduled_arrival_utc, real_arrival_utc,
       (epoch(scheduled_arrival_utc) - epoch(scheduled_departure_utc)) / 60 AS scheduled_minutes,
       (epoch(real_arrival_utc) - epoch(scheduled_arrival_utc)) / 60 AS arrival_delay_minutes
FROM flight_instants
