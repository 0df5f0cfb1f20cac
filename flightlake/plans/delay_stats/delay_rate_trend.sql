-- uses: newest_delay_stats
WITH months AS (SELECT *, year::BIGINT * 12 + month AS n FROM newest_delay_stats)
SELECT m.carrier, m.airport, m.year, m.month,
       max(p.arr_del15 / p.arr_flights) FILTER (p.n = m.n) AS delay_rate,
       max(p.arr_del15 / p.arr_flights) FILTER (p.n = m.n - 1) AS prev_month_rate,
       max(p.arr_del15 / p.arr_flights) FILTER (p.n = m.n - 12) AS prev_year_rate,
       sum(p.arr_del15) FILTER (p.n > m.n - 12) / sum(p.arr_flights) FILTER (p.n > m.n - 12) AS rate_12m,
       (count(*) FILTER (p.n > m.n - 12))::INT AS months_used
FROM months m
LEFT JOIN (SELECT * FROM months WHERE arr_flights > 0 AND arr_del15 IS NOT NULL) p
       ON p.carrier = m.carrier AND p.airport = m.airport AND p.n BETWEEN m.n - 12 AND m.n
GROUP BY ALL
