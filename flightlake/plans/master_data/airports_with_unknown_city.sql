-- uses: master_records
SELECT response_id, pos, run_id, code AS iata_code, texts['CityCode'] AS city_code,
       if(coalesce(texts['CityCode'], '') = '', 'no_city', 'unknown_city') AS reason
FROM master_records
WHERE endpoint = 'airports' AND (reason = 'no_city' OR texts['CityCode'] NOT IN (SELECT city_code FROM cities))
