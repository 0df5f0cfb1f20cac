-- uses: flight_instants
WITH timed AS (
    SELECT id, epoch(scheduled_arrival_utc) - epoch(scheduled_departure_utc) AS scheduled,
           list_sum([TRY_CAST(regexp_extract(total_journey_duration, unit[1], 1) AS DOUBLE) * unit[2]
                     FOR unit IN [('(\d+)D', 86400), ('(\d+)H', 3600), ('T.*?(\d+)M', 60), ('([\d.]+)S', 1)]]) AS stated
    FROM flights JOIN flight_instants USING (id)
    WHERE regexp_full_match(total_journey_duration, 'P(0Y)?(0M)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.0+)?S)?)?')
)
SELECT id, stated / 60 AS stated_minutes, scheduled / 60 AS scheduled_minutes,
       CASE WHEN (scheduled - stated) % 86400 = 0 THEN 'wrong_date'
            WHEN (scheduled - stated) % 3600 = 0 THEN 'wrong_zone'
            ELSE 'differs' END AS rule
FROM timed
WHERE scheduled <> stated
