-- uses: well_formed_records
SELECT code, name
FROM well_formed_records
WHERE endpoint = 'countries' AND code NOT IN (SELECT code FROM countries)
QUALIFY arrival = min(arrival) OVER (PARTITION BY code)
