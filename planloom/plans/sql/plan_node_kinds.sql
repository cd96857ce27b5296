-- uses: current_nodes
SELECT kind, kind IN ('Project', 'Filter', 'Union', 'LocalRelation', 'LogicalRelation') AS supported,
    count(*) AS node_count, count(DISTINCT domain) AS domains, count(*) FILTER (pos = 0) AS roots
FROM current_nodes
GROUP BY kind
