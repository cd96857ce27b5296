-- uses: flow_paths
-- The distance from each registered table to each flow that its data reaches.
SELECT source_name, restricted, p.domain, min(hops) + 1 AS distance
FROM source_tables
JOIN flow_reads r ON table_name = source_name
JOIN (FROM flow_paths UNION ALL SELECT domain, domain, 0 FROM current_plans) p ON upstream = r.domain
GROUP BY ALL
