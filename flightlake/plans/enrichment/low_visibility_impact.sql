-- uses: weather_readings, flight_instants
WITH kept AS (
    SELECT airport, "timestamp" AS taken, arg_max(visibility, doc_id) AS visibility
    FROM weather_readings
    WHERE airport IS NOT NULL AND "timestamp" IS NOT NULL AND visibility IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, least(taken + INTERVAL 90 MINUTE, lead(taken) OVER in_time) AS ends,
           coalesce(lag(visibility) OVER in_time < 1000
                    AND taken < lag(taken) OVER in_time + INTERVAL 90 MINUTE, false) AS continues
    FROM kept
    WINDOW in_time AS (PARTITION BY airport ORDER BY taken)
), episodes AS (
    SELECT airport, min(taken) AS episode_start, max(ends) AS episode_end, min(visibility) AS min_visibility
    FROM (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY airport ORDER BY taken) AS episode
          FROM linked WHERE visibility < 1000)
    GROUP BY airport, episode
)
SELECT e.*, count(f.id) AS departures, count(f.id) FILTER (departure_delay >= 15) AS delayed,
       count(f.id) FILTER (real_departure IS NULL) AS not_departed
FROM episodes e
LEFT JOIN flight_instants f
       ON f.origin = e.airport
      AND f.scheduled_departure_utc >= e.episode_start AND f.scheduled_departure_utc < e.episode_end
GROUP BY ALL
