-- Each capture once, with the reason why it is invalid, if it is.
WITH captures AS (SELECT DISTINCT * FROM plan_captures),
running AS (
    SELECT capture_id, n, node,
        1 + sum(node.num_children::BIGINT - 1) OVER (PARTITION BY capture_id ORDER BY n) AS still_open
    FROM (SELECT capture_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS n FROM captures)
),
shapes AS (
    SELECT capture_id,
        bool_or(node.kind IS NULL OR node.num_children IS NULL OR node.num_children < 0) AS has_bad_node,
        min(n) FILTER (still_open = 0) AS complete_after
    FROM running
    GROUP BY capture_id
)
SELECT captures.*,
    CASE
        WHEN domain IS NULL THEN 'null_domain'
        WHEN nodes IS NULL OR len(nodes) = 0 THEN 'no_nodes'
        WHEN has_bad_node THEN 'bad_node'
        WHEN complete_after < len(nodes) THEN 'extra_nodes'
        WHEN complete_after IS NULL THEN 'missing_nodes'
    END AS reason
FROM captures LEFT JOIN shapes USING (capture_id)
