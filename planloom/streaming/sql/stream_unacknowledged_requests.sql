-- uses: logged_attempts
SELECT DISTINCT request_id, run_id, domain, queued_at
FROM catalog_requests r
WHERE NOT EXISTS (
    FROM logged_attempts a
    WHERE a.request_id = r.request_id AND is_acknowledged
        AND sent_at BETWEEN queued_at AND queued_at + INTERVAL 10 MINUTES
)
