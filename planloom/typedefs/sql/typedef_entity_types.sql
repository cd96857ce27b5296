-- uses: entity_definitions
SELECT doc_id, ordinal, type_idx, coalesce(a.attribute_idx, -1) AS attribute_idx, type_name,
    coalesce(array_to_string(super_types, ','), '') AS super_types,
    a.attribute_name, a.attribute_type, a.is_optional
FROM (SELECT *, unnest(if(len(attributes) > 0, attributes, [NULL])) AS a FROM entity_definitions)
