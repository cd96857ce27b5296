-- uses: classic_steps
SELECT domain,
    count(kept_children)::INT AS kept_nodes,
    count(*) FILTER (kept_children IS NULL)::INT AS dropped_nodes,
    count(*) FILTER (kept_children IS NULL AND n.kind = 'LogicalRelation')::INT AS dropped_scans,
    count(*) FILTER (kept_children = 0 AND n.num_children > 0)::INT AS false_leaves,
    arg_min(n.kind, pos) FILTER (kept_children IS NULL) AS first_blocker
FROM current_nodes n LEFT JOIN classic_steps USING (domain, pos)
GROUP BY domain
