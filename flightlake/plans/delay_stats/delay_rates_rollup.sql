-- uses: newest_delay_stats
SELECT CASE grouping(carrier, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'carrier'
            ELSE 'all' END AS level,
       carrier, year, month, sum(arr_flights)::BIGINT AS flights, sum(arr_del15)::BIGINT AS late,
       sum(arr_delay)::BIGINT AS delay_minutes,
       CASE WHEN sum(arr_flights) > 0 THEN sum(arr_del15) / sum(arr_flights) END AS delay_rate,
       CASE WHEN sum(arr_flights) > 0 THEN sum(arr_cancelled) / sum(arr_flights) END AS cancel_rate,
       CASE WHEN sum(arr_flights) > 0 THEN sum(arr_diverted) / sum(arr_flights) END AS divert_rate
FROM newest_delay_stats
GROUP BY ROLLUP (carrier, year, month)
HAVING count(*) > 0
