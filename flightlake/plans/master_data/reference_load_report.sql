-- uses: master_pages
SELECT response_id, run_id, endpoint, counted AS records,
       (sum(counted) OVER (whole_run ORDER BY seq, response_id))::BIGINT AS running_total,
       (sum(counted) OVER whole_run)::BIGINT AS run_total,
       bool_or(outcome = 'last' AND json_type(links) IS DISTINCT FROM 'OBJECT') OVER whole_run
           AND NOT bool_or(outcome = 'skipped') OVER whole_run AS run_complete
FROM (SELECT *, if(accepted, len(records), 0) AS counted FROM master_pages)
WINDOW whole_run AS (PARTITION BY run_id, endpoint)
