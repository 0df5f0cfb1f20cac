SELECT o.iata_code AS origin, d.iata_code AS destination, DATE '2025-05-28' + days.n::INT AS flight_date,
       '/' || origin || '/' || destination || '/' || flight_date AS path
FROM airports o, airports d, range(7) days(n)
WHERE o.iata_code <> d.iata_code
