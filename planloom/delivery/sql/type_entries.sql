-- uses: document_bundles
-- Every named entity and relationship type, with the types that it needs and its value leaf by leaf.
WITH entries AS (
    SELECT doc_id, submitted_at, ordinal, category,
        generate_subscripts(listed, 1) AS type_idx, unnest(listed) AS entry
    FROM (
        SELECT *, 'entity' AS category, bundle -> '$.entityDefs[*]' AS listed FROM document_bundles
        UNION ALL
        SELECT *, 'relationship', bundle -> '$.relationshipDefs[*]' FROM document_bundles
    )
)
SELECT doc_id, submitted_at, ordinal, type_idx, category, entry ->> '$.name' AS type_name,
    [
        (t ->> '$') FOR t IN if(category = 'entity', json_extract(entry, '$.superTypes[*]'),
            json_extract(entry, ['$.endDef1.type', '$.endDef2.type']))
        IF json_type(t) = 'VARCHAR' AND (t ->> '$') NOT IN ('DataSet', 'Process')
    ] AS needs,
    [(a ->> '$.name') FOR a IN json_extract(entry, '$.attributeDefs[*]') IF json_type(a, '$.name') = 'VARCHAR']
        AS attribute_names,
    (SELECT list([fullkey, type, atom::VARCHAR] ORDER BY fullkey) FROM json_tree(entry)) AS leaves
FROM entries
WHERE json_type(entry, '$.name') = 'VARCHAR'
