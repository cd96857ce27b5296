-- uses: flow_paths
SELECT there.domain, min(there.upstream) AS cycle_group, count(*) AS group_size,
    bool_or(there.upstream = there.domain AND there.hops = 1) AS feeds_itself
FROM flow_paths there JOIN flow_paths back ON back.upstream = there.domain AND back.domain = there.upstream
GROUP BY there.domain
