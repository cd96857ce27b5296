-- uses: wanted_types
WITH RECURSIVE held AS (
    SELECT * FROM type_entries WHERE submitted_at < TIMESTAMP '2025-03-16'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY category, type_name ORDER BY (submitted_at, doc_id, ordinal, type_idx) DESC
    )
),
compared AS MATERIALIZED (
    SELECT category, type_name, w.doc_id, coalesce(w.needs, []) AS needs,
        CASE
            WHEN h.doc_id IS NULL THEN 'created'
            WHEN h.leaves IS NOT DISTINCT FROM w.leaves THEN 'unchanged'
            WHEN list_has_all(w.attribute_names, h.attribute_names) THEN 'updated'
            ELSE 'refused'
        END AS if_sent
    FROM wanted_types w LEFT JOIN held h USING (category, type_name)
),
-- The list of the entity types in place, which grows until it stays the same.
growing (names, earlier) AS (
    SELECT []::VARCHAR[], -1::BIGINT
    UNION ALL
    SELECT (
        SELECT coalesce(list(type_name), []) FROM compared
        WHERE category = 'entity' AND (if_sent = 'unchanged' OR (if_sent <> 'refused' AND list_has_all(names, needs)))
    ), len(names)
    FROM growing WHERE len(names) > earlier
)
SELECT category, type_name, doc_id,
    if(if_sent = 'unchanged' OR list_has_all(names, needs), if_sent, 'held_back') AS outcome
FROM compared, (SELECT arg_max(names, len(names)) AS names FROM growing)
