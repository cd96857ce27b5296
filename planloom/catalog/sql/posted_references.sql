-- uses: entity_posts
WITH pointers AS (
    SELECT request_id, queued_at, 'inputs' AS member, unnest(attributes -> '$.inputs[*]') AS pointer
    FROM entity_posts
    UNION ALL
    SELECT request_id, queued_at, 'outputs', unnest(attributes -> '$.outputs[*]') FROM entity_posts
    UNION ALL
    SELECT request_id, queued_at, 'relatedEntities', unnest(attributes -> '$.relatedEntities[*]')
    FROM entity_posts
    UNION ALL
    SELECT request_id, queued_at, unnest(['end1', 'end2']), unnest([doc -> '$.end1', doc -> '$.end2'])
    FROM parsed_requests
    WHERE endpoint = 'relationship'
)
SELECT DISTINCT request_id, queued_at, member, pointer ->> '$.uniqueAttributes.qualifiedName' AS referenced_name
FROM pointers
WHERE json_type(pointer, '$.uniqueAttributes.qualifiedName') = 'VARCHAR'
