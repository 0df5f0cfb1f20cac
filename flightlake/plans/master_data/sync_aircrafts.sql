-- uses: well_formed_records
SELECT code AS aircraft_code, texts['AirlineEquipCode'] AS airline_equip_code, name AS model
FROM well_formed_records
WHERE endpoint = 'aircraft' AND code NOT IN (SELECT aircraft_code FROM aircrafts)
QUALIFY arrival = min(arrival) OVER (PARTITION BY code)
