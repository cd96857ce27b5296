-- uses: current_nodes
WITH RECURSIVE first_descendants AS (
    -- A node's first child is the next in the list, so filters and unions take their outputs from there.
    SELECT *, min(pos) FILTER (kind NOT IN ('Filter', 'Union') OR num_children = 0)
        OVER (PARTITION BY domain ORDER BY pos DESC) AS provider
    FROM current_nodes
),
nodes AS MATERIALIZED (
    SELECT n.*,
        if(p.kind IN ('Project', 'LocalRelation', 'LogicalRelation'), p."columns", []) AS outputs,
        [regexp_replace(o, '(?s)^.* AS ', '') FOR o IN outputs] AS names,
        [regexp_replace(o, '(?s)^(.*) AS .*', '\1') FOR o IN outputs] AS bodies
    FROM first_descendants n JOIN current_nodes p ON p.domain = n.domain AND p.pos = n.provider
),
trace (domain, output_idx, output_name, pos, n) AS (
    SELECT domain, (generate_subscripts(names, 1) - 1)::INT, unnest(names), 0, generate_subscripts(names, 1)
    FROM nodes
    WHERE pos = 0
    UNION ALL
    SELECT t.domain, output_idx, output_name, c.pos,
        CASE
            WHEN p.kind = 'Project' THEN list_position(c.names, p.bodies[n])
            WHEN p.kind = 'Union' AND p.by_name THEN list_position(c.names, p.names[n])
            ELSE n
        END
    FROM trace t
    JOIN nodes p ON p.domain = t.domain AND p.pos = t.pos
    JOIN nodes c ON c.domain = t.domain AND c.parent_pos = t.pos
    WHERE p.outputs[n] IS NOT NULL AND (p.kind = 'Union' OR p.kind IN ('Project', 'Filter') AND c.sibling_idx = 0)
)
SELECT domain, output_idx, pos AS relation_pos, output_name, source, outputs[n] AS origin_column
FROM trace JOIN nodes USING (domain, pos)
WHERE kind IN ('LocalRelation', 'LogicalRelation') AND outputs[n] IS NOT NULL
