SELECT carrier, airport,
       (lag(reported) OVER (PARTITION BY carrier, airport ORDER BY reported) + INTERVAL 1 MONTH)::DATE
           AS first_missing,
       (reported - INTERVAL 1 MONTH)::DATE AS last_missing,
       date_diff('month', first_missing, reported)::INT AS months
FROM (SELECT DISTINCT carrier, airport, make_date(year, month, 1) AS reported
      FROM delay_stats
      WHERE carrier IS NOT NULL AND airport IS NOT NULL AND arr_flights IS NOT NULL
        AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12)
QUALIFY first_missing < reported
