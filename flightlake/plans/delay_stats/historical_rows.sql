-- The historical delay table without its serial id.
SELECT 'BTS' AS source, arr_delay AS delay_minutes, coalesce(arr_del15 > 0, false) AS is_delayed,
       id AS bts_flight_history_id
FROM delay_stats
