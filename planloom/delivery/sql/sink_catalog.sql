-- uses: publish_lineage
SELECT domain, phase, request_key, if(phase > failed_in, NULL, status) AS status,
    CASE WHEN phase > failed_in THEN 'held_back' WHEN status = 200 THEN 'delivered' ELSE 'failed' END AS outcome
FROM (SELECT *, min(phase) FILTER (status <> 200) OVER (PARTITION BY domain) AS failed_in FROM publish_lineage)
