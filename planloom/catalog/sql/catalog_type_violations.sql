-- uses: entity_posts, typedef_effective_attributes
SELECT request_id, '' AS attribute_name, type_name, 'unknown_type' AS violation
FROM entity_posts ANTI JOIN current_types USING (type_name)
UNION
SELECT request_id, attribute_name, type_name, 'undeclared_attribute'
FROM (SELECT request_id, type_name, unnest(json_keys(attributes)) AS attribute_name FROM entity_posts)
SEMI JOIN current_types USING (type_name)
ANTI JOIN typedef_effective_attributes USING (type_name, attribute_name)
WHERE attribute_name NOT IN ('qualifiedName', 'name', 'description')
