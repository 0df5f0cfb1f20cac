-- uses: plan_schedule_requests
SELECT origin, destination, flight_date, count(DISTINCT response_id) AS attempts,
       last(status ORDER BY fetched_at, response_id) AS last_status
FROM plan_schedule_requests
LEFT JOIN (SELECT * FROM responses WHERE endpoint = 'schedules') USING (origin, destination, flight_date)
GROUP BY origin, destination, flight_date
HAVING count(*) FILTER (status IN (200, 404)) = 0
