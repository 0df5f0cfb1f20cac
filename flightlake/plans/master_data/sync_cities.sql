-- uses: well_formed_records
SELECT city_code, name, country_code
FROM well_formed_records
WHERE endpoint = 'cities' AND country_code IN (SELECT code FROM countries)
  AND code NOT IN (SELECT city_code FROM cities)
QUALIFY arrival = min(arrival) OVER (PARTITION BY code)
