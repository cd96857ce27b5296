-- uses: current_nodes
SELECT domain, pos, (generate_subscripts("columns", 1) - 1)::INT AS ordinal, kind, source,
    unnest("columns") AS column_name
FROM current_nodes
WHERE kind IN ('LocalRelation', 'LogicalRelation')
