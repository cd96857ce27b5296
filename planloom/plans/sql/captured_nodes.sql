-- uses: valid_captures
-- The nodes of all valid captures, placed by walking each list with a stack of the places still to fill.
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT capture_id, domain, (generate_subscripts(nodes, 1) - 1)::INT AS pos, unnest(nodes) AS node
    FROM valid_captures
),
walk (capture_id, pos, places) AS (
    SELECT capture_id, 0, [{parent_pos: NULL::INT, depth: 1, sibling_idx: 0}] FROM valid_captures
    UNION ALL
    SELECT capture_id, pos + 1,
        list_transform(
            range(node.num_children),
            lambda i: {parent_pos: pos, depth: places[1].depth + 1, sibling_idx: i::INT}
        ) || places[2:]
    FROM walk JOIN listed USING (capture_id, pos)
)
SELECT capture_id, domain, pos, node.*, unnest(places[1]),
    places[1].depth || '_' || places[1].sibling_idx AS sibling_label,
    places[1].depth || '_' || (row_number() OVER (PARTITION BY capture_id, places[1].depth ORDER BY pos) - 1)
        AS unique_label
FROM walk JOIN listed USING (capture_id, pos)
