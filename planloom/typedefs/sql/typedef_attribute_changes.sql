-- uses: entity_definitions
WITH versions AS (
    SELECT * FROM entity_definitions
    WHERE type_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type_name, doc_id ORDER BY ordinal DESC, type_idx DESC) = 1
),
pairs AS (
    SELECT type_name, doc_id, lag(doc_id) OVER (PARTITION BY type_name ORDER BY submitted_at, doc_id) AS before
    FROM versions
    QUALIFY before IS NOT NULL
),
declared AS (
    SELECT type_name AS owner, doc_id AS id, a.attribute_name, a.attribute_type
    FROM (SELECT *, unnest(attributes) AS a FROM versions)
    WHERE a.attribute_name IS NOT NULL
    QUALIFY a.attribute_idx = max(a.attribute_idx) OVER (PARTITION BY type_name, doc_id, a.attribute_name)
),
earlier AS (SELECT * FROM pairs JOIN declared ON owner = type_name AND id = before),
later AS (SELECT * FROM pairs JOIN declared ON owner = type_name AND id = doc_id)
SELECT type_name, doc_id, attribute_name,
    CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    earlier.attribute_type AS old_type, later.attribute_type AS new_type
FROM earlier FULL JOIN later USING (type_name, doc_id, attribute_name)
WHERE earlier.id IS NULL OR later.id IS NULL OR old_type IS DISTINCT FROM new_type
