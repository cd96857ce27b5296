-- uses: parsed_requests
SELECT *, doc ->> '$.typeName' AS type_name,
    doc ->> '$.end1.uniqueAttributes.qualifiedName' AS end1,
    doc ->> '$.end2.uniqueAttributes.qualifiedName' AS end2
FROM parsed_requests
WHERE endpoint = 'relationship'
    AND json_type(doc, '$.typeName') = 'VARCHAR'
    AND json_type(doc, '$.end1.uniqueAttributes.qualifiedName') = 'VARCHAR'
    AND json_type(doc, '$.end2.uniqueAttributes.qualifiedName') = 'VARCHAR'
