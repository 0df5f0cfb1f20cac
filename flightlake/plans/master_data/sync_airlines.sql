-- uses: well_formed_records
SELECT code AS airline_code, name AS airline_name, texts['AirlineID_ICAO'] AS airline_code_icao
FROM well_formed_records
WHERE endpoint = 'airlines' AND code NOT IN (SELECT airline_code FROM airlines)
QUALIFY arrival = min(arrival) OVER (PARTITION BY code)
