-- uses: newest_delay_stats
SELECT year, month,
       (row_number() OVER (PARTITION BY year, month ORDER BY late / flights DESC, flights DESC, airport))::INT
           AS place,
       airport, flights, late, late / flights AS delay_rate
FROM (SELECT year, month, airport, sum(arr_flights)::BIGINT AS flights, sum(arr_del15)::BIGINT AS late
      FROM newest_delay_stats
      WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL
      GROUP BY ALL)
WHERE flights >= 100
QUALIFY place <= 10
