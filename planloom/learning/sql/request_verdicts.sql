-- Whether the first answer about each request's content refused it; null if there was no such answer.
SELECT request_id, queued_at,
    first(status IN (400, 404, 413) ORDER BY sent_at, delivery_id)
        FILTER (status BETWEEN 200 AND 299 OR status IN (400, 404, 409, 413)) AS refused
FROM catalog_requests LEFT JOIN delivery_log USING (request_id)
GROUP BY request_id, queued_at
