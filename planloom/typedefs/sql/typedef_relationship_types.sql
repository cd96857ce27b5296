-- uses: document_bundles
WITH entries AS (
    SELECT doc_id, ordinal, (generate_subscripts(bundle -> '$.relationshipDefs[*]', 1) - 1)::INT AS type_idx,
        unnest(bundle -> '$.relationshipDefs[*]') AS r
    FROM document_bundles
),
ends AS (SELECT *, unnest([1, 2]) AS end_no, unnest([r -> '$.endDef1', r -> '$.endDef2']) AS e FROM entries)
SELECT doc_id, ordinal, type_idx, end_no,
    if(json_type(r, '$.name') = 'VARCHAR', r ->> '$.name', NULL) AS type_name,
    if(json_type(r, '$.relationshipCategory') = 'VARCHAR', r ->> '$.relationshipCategory', NULL) AS category,
    if(json_type(r, '$.relationshipLabel') = 'VARCHAR', r ->> '$.relationshipLabel', NULL) AS label,
    if(json_type(r, '$.propagateTags') = 'VARCHAR', r ->> '$.propagateTags', NULL) AS propagate_tags,
    if(json_type(e, '$.type') = 'VARCHAR', e ->> '$.type', NULL) AS end_type,
    if(json_type(e, '$.name') = 'VARCHAR', e ->> '$.name', NULL) AS end_name,
    if(json_type(e, '$.isContainer') = 'BOOLEAN', (e ->> '$.isContainer') = 'true', NULL) AS is_container,
    if(json_type(e, '$.cardinality') = 'VARCHAR', e ->> '$.cardinality', NULL) AS cardinality
FROM ends
