-- uses: logged_attempts
SELECT request_id, domain, count(*) OVER of_request AS attempts, sent_at AS last_sent_at, status AS last_status,
    if(json_type(answer, '$.errorCode') = 'VARCHAR', answer ->> '$.errorCode', NULL) AS error_code,
    status IS NULL OR status = 429 OR status >= 500 AS retryable
FROM (SELECT *, try_cast(response AS JSON) AS answer FROM logged_attempts)
WINDOW of_request AS (PARTITION BY request_id)
QUALIFY NOT bool_or(is_acknowledged) OVER of_request
    AND row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC, delivery_id DESC) = 1
