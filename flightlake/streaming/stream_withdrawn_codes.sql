-- uses: master_pages, master_records, reference_load_report
WITH listings AS (
    SELECT endpoint, code, run_id, fetched_at FROM master_records
    UNION ALL SELECT 'countries', code, NULL, NULL FROM countries
    UNION ALL SELECT 'cities', city_code, NULL, NULL FROM cities
    UNION ALL SELECT 'airports', iata_code, NULL, NULL FROM airports
    UNION ALL SELECT 'airlines', airline_code, NULL, NULL FROM airlines
    UNION ALL SELECT 'aircraft', aircraft_code, NULL, NULL FROM aircrafts
), codes AS (
    SELECT endpoint, code, bool_or(run_id IS NULL) AS stored, count(DISTINCT run_id) AS runs,
           max(fetched_at) AS last_listed, list(DISTINCT run_id) AS run_ids
    FROM listings
    WHERE code <> ''
    GROUP BY ALL
), complete AS (
    SELECT p.endpoint, p.run_id, fetched_at
    FROM master_pages p JOIN reference_load_report USING (response_id)
    WHERE run_complete AND outcome = 'last'
)
SELECT c.endpoint, code, stored, runs, last_listed, count(run_id) AS missed_runs, count(run_id) > 0 AS withdrawn
FROM codes c
LEFT JOIN complete r ON r.endpoint = c.endpoint AND NOT list_contains(run_ids, run_id)
                    AND (last_listed IS NULL OR fetched_at > last_listed)
GROUP BY ALL
