-- uses: parsed_requests, logged_attempts
SELECT request_id, run_id, phase,
    (SELECT count(*) FROM logged_attempts a WHERE a.request_id = r.request_id) AS earlier_attempts,
    CASE
        WHEN phase > min(phase) FILTER (doc IS NULL) OVER (PARTITION BY run_id) THEN 'held_back'
        WHEN doc IS NULL THEN 'failed'
        ELSE 'delivered'
    END AS outcome
FROM parsed_requests r
WHERE request_id NOT IN (SELECT request_id FROM logged_attempts WHERE is_acknowledged)
