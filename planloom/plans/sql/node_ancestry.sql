-- uses: current_nodes
-- Each current node with itself and with each node above it.
WITH RECURSIVE up (domain, pos, above) AS (
    SELECT domain, pos, pos FROM current_nodes
    UNION ALL
    SELECT up.domain, up.pos, n.parent_pos
    FROM up JOIN current_nodes n ON n.domain = up.domain AND n.pos = up.above
    WHERE n.parent_pos IS NOT NULL
)
SELECT * FROM up
