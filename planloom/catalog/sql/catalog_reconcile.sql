-- uses: entity_posts, payload_entities
SELECT qualified_name,
    CASE WHEN last_queued_at IS NULL THEN 'missing' WHEN expected THEN 'present' ELSE 'stale' END AS state,
    last_queued_at
FROM (SELECT DISTINCT qualified_name, true AS expected FROM payload_entities)
FULL JOIN (SELECT qualified_name, max(queued_at) AS last_queued_at FROM entity_posts GROUP BY ALL)
    USING (qualified_name)
