-- The usable entries of the successful schedule responses.
-- uses: readable_responses
WITH listed AS (
    SELECT *, CASE json_type(doc, '$.ScheduleResource.Schedule')
                  WHEN 'ARRAY' THEN json_extract(doc, '$.ScheduleResource.Schedule[*]')
                  WHEN 'OBJECT' THEN [doc -> '$.ScheduleResource.Schedule'] END AS entries
    FROM readable_responses
    WHERE endpoint = 'schedules' AND status = 200
)
SELECT response_id, pos, entry ->> '$.Flight.MarketingCarrier.FlightNumber' AS flight_number,
       entry ->> '$.Flight.MarketingCarrier.AirlineID' AS airline_code,
       origin AS departure_airport, destination AS arrival_airport,
       CASE WHEN json_type(entry, '$.OperatingDays') = 'NULL' THEN NULL
            WHEN json_exists(entry, '$.OperatingDays.DaysOfOperation')
                THEN entry ->> '$.OperatingDays.DaysOfOperation'
            ELSE '1111111' END AS operating_days,
       fetched_at, flight_date
FROM (SELECT *, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry FROM listed)
WHERE json_type(entry, '$.Flight.MarketingCarrier.FlightNumber') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND json_type(entry, '$.Flight.MarketingCarrier.AirlineID') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
