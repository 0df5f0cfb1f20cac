-- Each flight's moments as instants. A repeated local time takes the offset of the day before.
-- uses: flight_moments, zoned_airports
SELECT f.*,
       list_transform(
           list_zip(moments, [o.zone_name, o.zone_name, d.zone_name, d.zone_name]),
           lambda m: CASE WHEN timezone(m[2], timezone(m[2], m[1] - INTERVAL 24 HOUR) + INTERVAL 24 HOUR) = m[1]
                          THEN timezone(m[2], m[1] - INTERVAL 24 HOUR) + INTERVAL 24 HOUR
                          ELSE timezone(m[2], m[1]) END) AS instants,
       instants[1] AS scheduled_departure_utc, instants[2] AS real_departure_utc,
       instants[3] AS scheduled_arrival_utc, instants[4] AS real_arrival_utc
FROM flight_moments f
LEFT JOIN zoned_airports o ON o.iata_code = f.origin
LEFT JOIN zoned_airports d ON d.iata_code = f.destination
