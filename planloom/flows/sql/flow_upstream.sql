-- uses: flow_paths
SELECT domain, upstream, hops FROM flow_paths WHERE domain <> upstream
