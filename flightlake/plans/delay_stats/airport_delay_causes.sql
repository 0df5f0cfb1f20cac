-- uses: newest_delay_stats
SELECT airport, year, list_sum(minutes)::BIGINT AS cause_minutes,
       CASE WHEN cause_minutes > 0 THEN minutes[1] / cause_minutes END AS carrier_share,
       CASE WHEN cause_minutes > 0 THEN minutes[2] / cause_minutes END AS weather_share,
       CASE WHEN cause_minutes > 0 THEN minutes[3] / cause_minutes END AS nas_share,
       CASE WHEN cause_minutes > 0 THEN minutes[4] / cause_minutes END AS security_share,
       CASE WHEN cause_minutes > 0 THEN minutes[5] / cause_minutes END AS late_aircraft_share,
       CASE WHEN cause_minutes > 0 THEN
           ['carrier', 'weather', 'nas', 'security', 'late_aircraft'][list_position(minutes, list_max(minutes))]
       END AS main_cause
FROM (SELECT airport, year,
             list_transform([sum(carrier_delay), sum(weather_delay), sum(nas_delay), sum(security_delay),
                             sum(late_aircraft_delay)], lambda m: coalesce(m, 0)) AS minutes
      FROM newest_delay_stats
      GROUP BY airport, year)
