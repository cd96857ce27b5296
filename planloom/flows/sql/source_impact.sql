-- uses: source_reach
SELECT source_name, count(*) FILTER (distance = 1) AS direct_flows, count(distance) AS affected_flows,
    count(DISTINCT team) AS affected_teams, coalesce(max(distance), 0) AS max_distance
FROM source_tables LEFT JOIN source_reach USING (source_name) LEFT JOIN flow_owners USING (domain)
GROUP BY source_name
