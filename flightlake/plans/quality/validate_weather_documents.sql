-- uses: weather_readings
SELECT doc_id, finding[1] AS field, finding[2] AS rule
FROM (SELECT doc_id,
             unnest([('airport', 'missing', airport IS NULL),
                     ('timestamp', 'missing', "timestamp" IS NULL),
                     ('valid_until', 'missing', valid_until IS NULL),
                     ('weather', 'missing', NOT has_weather),
                     ('weather.temperature', 'missing', has_weather AND temperature IS NULL),
                     ('weather.wind_speed', 'missing', has_weather AND wind_speed IS NULL),
                     ('weather.visibility', 'missing', has_weather AND visibility IS NULL),
                     ('weather.conditions', 'missing', has_weather AND conditions IS NULL),
                     ('weather.conditions', 'wrong_type', list_count(conditions) < len(conditions))]) AS finding
      FROM weather_readings)
WHERE finding[3]
