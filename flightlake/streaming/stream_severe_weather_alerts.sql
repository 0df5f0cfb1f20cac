-- uses: weather_readings
WITH severe AS (
    SELECT *, coalesce("timestamp" >= lag("timestamp") OVER (PARTITION BY airport ORDER BY "timestamp")
                                      + INTERVAL 90 MINUTE, true) AS starts_alert
    FROM weather_readings
    WHERE airport IS NOT NULL AND "timestamp" IS NOT NULL
      AND (visibility < 1000 OR wind_speed >= 15 OR list_has_any(conditions, ['Thunderstorm', 'Snow']))
)
SELECT airport, min("timestamp") AS alert_start, max("timestamp") + INTERVAL 90 MINUTE AS alert_end,
       count(*) AS documents, min(visibility) AS min_visibility, max(wind_speed) AS max_wind_speed
FROM (SELECT *, sum(starts_alert::INT) OVER (PARTITION BY airport ORDER BY "timestamp") AS alert FROM severe)
GROUP BY airport, alert
