-- uses: flow_reads
SELECT w.domain AS producer, r.domain AS consumer, table_name, scans,
    (SELECT team FROM flow_owners o WHERE o.domain = w.domain) AS producer_team,
    (SELECT team FROM flow_owners o WHERE o.domain = r.domain) AS consumer_team
FROM current_plans w JOIN flow_reads r ON table_name = target
