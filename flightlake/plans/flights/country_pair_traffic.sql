-- uses: flight_moments
SELECT o.country_code AS from_country, d.country_code AS to_country, oc.name AS from_name, dc.name AS to_name,
       count(*) AS flights, count(DISTINCT airline) AS airlines, avg((arrival_delay >= 15)::INT) AS late_share
FROM flight_moments f
LEFT JOIN airports o ON o.iata_code = f.origin
LEFT JOIN airports d ON d.iata_code = f.destination
LEFT JOIN countries oc ON oc.code = o.country_code
LEFT JOIN countries dc ON dc.code = d.country_code
GROUP BY ALL
