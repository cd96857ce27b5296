-- uses: entity_posts
SELECT qualified_name, request_id, type_name,
    if(json_type(attributes, '$.name') = 'VARCHAR', attributes ->> '$.name', NULL) AS name,
    if(json_type(attributes, '$.condition') = 'VARCHAR', attributes ->> '$.condition', NULL) AS condition,
    if(json_type(attributes, '$.columns') = 'ARRAY', json_array_length(attributes, '$.columns'), NULL)::INT
        AS column_count,
    if(json_type(attributes, '$.inputs') = 'ARRAY', json_array_length(attributes, '$.inputs'), NULL)::INT
        AS input_count,
    min(queued_at) OVER (PARTITION BY qualified_name) AS first_queued_at,
    count(*) OVER (PARTITION BY qualified_name) AS posts
FROM entity_posts
QUALIFY row_number() OVER (PARTITION BY qualified_name ORDER BY queued_at DESC, request_id DESC) = 1
