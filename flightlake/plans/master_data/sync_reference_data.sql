-- uses: master_records, well_formed_records
WITH stored (endpoint, code) AS (
    SELECT 'countries', code FROM countries
    UNION ALL SELECT 'cities', city_code FROM cities
    UNION ALL SELECT 'airports', iata_code FROM airports
    UNION ALL SELECT 'airlines', airline_code FROM airlines
    UNION ALL SELECT 'aircraft', aircraft_code FROM aircrafts
), in_known_country AS (
    SELECT * FROM well_formed_records
    WHERE endpoint NOT IN ('cities', 'airports')
       OR country_code IN (SELECT code FROM countries
                           UNION SELECT code FROM well_formed_records WHERE endpoint = 'countries')
), valid AS (
    SELECT * FROM in_known_country
    WHERE endpoint <> 'airports'
       OR city_code IN (SELECT city_code FROM cities
                        UNION SELECT code FROM in_known_country WHERE endpoint = 'cities')
), counted AS (
    SELECT if(e = 'aircraft', 'aircrafts', e) AS table_name,
           (SELECT count(*) FROM master_records WHERE endpoint = e) AS records,
           (SELECT count(*) FROM valid WHERE endpoint = e) AS valid_records,
           (SELECT count(DISTINCT code) FROM valid WHERE endpoint = e) AS codes,
           (SELECT count(DISTINCT code) FROM valid ANTI JOIN stored USING (endpoint, code)
            WHERE endpoint = e) AS appended,
           (SELECT count(*) FROM stored WHERE endpoint = e) AS stored_rows
    FROM (SELECT unnest(['countries', 'cities', 'airports', 'airlines', 'aircraft']) AS e)
)
SELECT table_name, records, records - valid_records AS dropped, valid_records - codes AS repeated,
       codes - appended AS already_stored, appended, stored_rows + appended AS total_rows
FROM counted
