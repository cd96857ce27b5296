-- uses: document_bundles
SELECT doc_id, submitted_at, ordinal, type_idx,
    if(json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', NULL) AS type_name,
    coalesce([(s ->> '$') FOR s IN json_extract(entry, '$.superTypes[*]') IF json_type(s) = 'VARCHAR'], [])
        AS super_types,
    list_transform(json_extract(entry, '$.attributeDefs[*]'), lambda a, n: {
        attribute_idx: (n - 1)::INT,
        attribute_name: if(json_type(a, '$.name') = 'VARCHAR', a ->> '$.name', NULL),
        attribute_type: if(json_type(a, '$.typeName') = 'VARCHAR', a ->> '$.typeName', NULL),
        is_optional: if(json_type(a, '$.isOptional') = 'BOOLEAN', (a ->> '$.isOptional') = 'true', NULL)
    }) AS attributes
FROM (
    SELECT *, (generate_subscripts(bundle -> '$.entityDefs[*]', 1) - 1)::INT AS type_idx,
        unnest(bundle -> '$.entityDefs[*]') AS entry
    FROM document_bundles
)
