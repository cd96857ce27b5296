-- uses: entity_posts, relationship_posts
SELECT request_id, endpoint, domain,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN doc IS NULL THEN 'malformed'
        WHEN endpoint = 'entity' AND json_type(doc, '$.entity.typeName') = 'VARCHAR' THEN 'no_name'
        WHEN endpoint = 'relationship' AND json_type(doc, '$.typeName') = 'VARCHAR' THEN 'no_name'
        WHEN endpoint IN ('entity', 'relationship') THEN 'no_type'
    END AS reason
FROM parsed_requests ANTI JOIN entity_posts USING (request_id) ANTI JOIN relationship_posts USING (request_id)
WHERE reason IS NOT NULL
