-- uses: parsed_requests
SELECT *, doc ->> '$.entity.typeName' AS type_name, doc -> '$.entity.attributes' AS attributes,
    doc ->> '$.entity.attributes.qualifiedName' AS qualified_name
FROM parsed_requests
WHERE endpoint = 'entity'
    AND json_type(doc, '$.entity.typeName') = 'VARCHAR'
    AND json_type(doc, '$.entity.attributes.qualifiedName') = 'VARCHAR'
