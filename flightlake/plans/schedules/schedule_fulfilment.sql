-- uses: schedule_entries, flight_moments
SELECT airline_code, flight_date, count(*) AS published, count(*) FILTER (arrivals > 0) AS completed,
       count(*) FILTER (matches > 0 AND arrivals = 0) AS incomplete, count(*) FILTER (matches = 0) AS not_in_feed
FROM (SELECT s.airline_code, ltrim(s.flight_number, '0'), s.flight_date,
             count(f.id) AS matches, count(f.real_arrival) AS arrivals
      FROM schedule_entries s
      LEFT JOIN flight_moments f
             ON f.airline = s.airline_code AND f.flight_date = s.flight_date
            AND ltrim(f.flight_number, '0') = ltrim(s.flight_number, '0')
      WHERE s.flight_date IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
