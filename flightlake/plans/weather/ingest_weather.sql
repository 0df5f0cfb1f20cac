-- uses: readable_responses, validate_weather_responses
SELECT response_id, airport, fetched_at AS "timestamp", fetched_at + INTERVAL 90 MINUTE AS valid_until,
       TRY_CAST(doc ->> '$.main.temp' AS DOUBLE) AS temperature,
       TRY_CAST(doc ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
       CASE WHEN json_exists(doc, '$.visibility') THEN TRY_CAST(doc ->> '$.visibility' AS INT)
            ELSE 0 END AS visibility,
       doc ->> '$.weather[*].main' AS conditions
FROM readable_responses
WHERE endpoint = 'weather' AND status = 200 AND airport IS NOT NULL
  AND response_id NOT IN (SELECT response_id FROM validate_weather_responses
                          WHERE field <> 'visibility' OR rule <> 'missing')
