-- uses: current_plans
SELECT domain, captured_at, node.source AS table_name, count(*)::INT AS scans
FROM (SELECT domain, captured_at, unnest(nodes) AS node FROM current_plans)
WHERE node.source IS NOT NULL
GROUP BY ALL
