-- uses: current_nodes
SELECT domain, pos, (generate_subscripts("columns", 1) - 1)::INT AS ordinal, unnest("columns") AS expression
FROM current_nodes
WHERE kind = 'Project'
