-- uses: logged_attempts
WITH fates AS (
    SELECT request_id, r.run_id, r.phase, bool_or(is_acknowledged) AS done, max(sent_at) AS sent_at
    FROM catalog_requests r LEFT JOIN logged_attempts USING (request_id)
    GROUP BY ALL
)
SELECT run_id, count(*) FILTER (done) AS acknowledged, count(*) FILTER (NOT done) AS failed,
    count(*) FILTER (done IS NULL) AS unsent,
    CASE
        WHEN unsent = count(*) THEN 'not_started'
        WHEN unsent > 0 THEN 'stopped'
        WHEN failed > 0 THEN 'failed'
        ELSE 'complete'
    END AS state,
    min(phase) FILTER (done IS NOT TRUE) AS resume_phase, max(sent_at) AS last_sent_at
FROM fates
GROUP BY run_id
