-- uses: schedule_entries
SELECT departure_airport, arrival_airport, weekday::INT AS weekday, count(*) AS services,
       count(DISTINCT airline_code) AS airlines
FROM (SELECT * FROM schedule_entries
      WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY airline_code, flight_number, departure_airport, arrival_airport
                                 ORDER BY fetched_at DESC, response_id DESC, pos) = 1),
     range(1, 8) week(weekday)
WHERE regexp_full_match(operating_days, '[01]{7}') AND operating_days[weekday] = '1'
GROUP BY ALL
