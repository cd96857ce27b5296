-- uses: entity_definitions
SELECT DISTINCT doc_id, ordinal, type_name, super_type,
    if(EXISTS (FROM entity_definitions d WHERE d.type_name = super_type), 'defined_later', 'unknown') AS reason
FROM (SELECT *, unnest(super_types) AS super_type FROM entity_definitions WHERE type_name IS NOT NULL) u
WHERE super_type NOT IN ('DataSet', 'Process') AND NOT EXISTS (
    FROM entity_definitions d
    WHERE d.type_name = super_type
        AND (d.submitted_at, d.doc_id, d.ordinal) <= (u.submitted_at, u.doc_id, u.ordinal)
)
