-- uses: weather_readings, zoned_airports
WITH dated AS (
    SELECT w.*, timezone(zone_name, "timestamp")::DATE AS local_date
    FROM weather_readings w JOIN zoned_airports a ON a.iata_code = w.airport
    WHERE "timestamp" IS NOT NULL
), mentions AS (
    SELECT airport, local_date, condition, count(DISTINCT doc_id) AS documents
    FROM (SELECT airport, local_date, doc_id, unnest(conditions) AS condition FROM dated)
    WHERE condition IS NOT NULL
    GROUP BY ALL
)
SELECT airport, local_date, count(*) AS documents, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       max(wind_speed) AS max_wind_speed, min(visibility) AS min_visibility,
       (SELECT first(condition ORDER BY m.documents DESC, condition) FROM mentions m
        WHERE m.airport = d.airport AND m.local_date = d.local_date) AS main_condition
FROM dated d
GROUP BY airport, local_date
