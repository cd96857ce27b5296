-- uses: logged_attempts
SELECT phase, coalesce(status, 0) AS status, count(*) AS attempts, count(DISTINCT request_id) AS requests,
    count(DISTINCT domain) AS domains, max(sent_at) AS last_sent_at,
    last(response ORDER BY sent_at, delivery_id) AS last_response
FROM logged_attempts
GROUP BY ALL
