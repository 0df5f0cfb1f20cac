SELECT id, 'too_many_flights' AS rule, arr_del15::BIGINT + arr_cancelled + arr_diverted AS actual,
       arr_flights::BIGINT AS expected
FROM delay_stats WHERE actual > expected
UNION ALL
SELECT id, 'cause_minutes',
       carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay AS actual, arr_delay
FROM delay_stats WHERE actual <> arr_delay
UNION ALL
SELECT id, 'cause_counts',
       carrier_ct::BIGINT + weather_ct + nas_ct + security_ct + late_aircraft_ct AS actual, arr_del15
FROM delay_stats WHERE abs(actual - arr_del15) > 2
