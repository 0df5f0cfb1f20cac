SELECT endpoint, to_timestamp((floor(epoch(fetched_at) / 900) - quarters.n) * 900) AS window_start,
       count(*) AS requests, count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status = 404) AS not_found, count(*) FILTER (status = 429) AS throttled,
       requests - succeeded - not_found - throttled AS failed
FROM (SELECT DISTINCT response_id, endpoint, status, fetched_at FROM responses), range(4) quarters(n)
GROUP BY endpoint, window_start
