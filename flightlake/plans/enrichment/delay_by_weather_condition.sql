-- uses: flight_moments, enrich_flights_with_weather
SELECT condition, count(*) AS flights, count(arrival_delay) AS measured,
       avg((arrival_delay >= 15)::INT) AS late_share, avg(arrival_delay) AS mean_delay
FROM (SELECT arrival_delay,
             unnest(CASE WHEN doc_id IS NULL THEN ['(no weather)']
                         WHEN len(list_distinct(conditions)) > 0 THEN list_distinct(conditions)
                         ELSE ['(none)'] END) AS condition
      FROM flight_moments JOIN enrich_flights_with_weather USING (id))
GROUP BY ALL
