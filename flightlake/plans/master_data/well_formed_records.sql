-- The records that pass every rule of their table other than its foreign keys.
-- uses: master_records
SELECT *, texts['CityCode'] AS city_code, texts['CountryCode'] AS country_code
FROM master_records
WHERE length(code) BETWEEN 1 AND 10
  AND length(name) BETWEEN 1 AND if(endpoint IN ('airports', 'airlines'), 255, 100)
  AND CASE endpoint
      WHEN 'countries' THEN true
      WHEN 'cities' THEN length(texts['CountryCode']) BETWEEN 1 AND 10
      WHEN 'airports' THEN length(texts['CountryCode']) BETWEEN 1 AND 10
                       AND length(texts['CityCode']) BETWEEN 1 AND 10
                       AND length(coalesce(texts['TimeZoneId'], '')) <= 100
                       AND length(coalesce(texts['UtcOffset'], '')) <= 10
      WHEN 'airlines' THEN length(coalesce(texts['AirlineID_ICAO'], '')) <= 10
      WHEN 'aircraft' THEN length(coalesce(texts['AirlineEquipCode'], '')) <= 10
  END
