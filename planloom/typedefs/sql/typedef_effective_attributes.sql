-- uses: typedef_ancestors
SELECT type_name, a.attribute_name, a.attribute_type, declared_by, distance
FROM (
    SELECT type_name, ancestor AS declared_by, distance FROM typedef_ancestors
    UNION ALL
    SELECT type_name, type_name, 0 FROM current_types
)
JOIN (SELECT type_name AS declared_by, unnest(attributes) AS a FROM current_types) USING (declared_by)
WHERE a.attribute_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY type_name, a.attribute_name ORDER BY distance, declared_by, a.attribute_idx DESC
) = 1
