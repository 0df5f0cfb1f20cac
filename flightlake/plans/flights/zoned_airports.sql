-- The airports whose time zone is an IANA name.
SELECT iata_code, timezone AS zone_name
FROM airports
WHERE timezone IN (SELECT name FROM pg_timezone_names())
  AND (length(timezone) > 3 OR timezone IN ('CET', 'EET', 'EST', 'GB', 'GMT', 'HST', 'MET', 'MST', 'NZ', 'PRC',
                                            'ROK', 'UCT', 'UTC', 'WET'))
