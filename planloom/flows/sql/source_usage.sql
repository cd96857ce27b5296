-- uses: flow_reads
SELECT table_name, table_name IN (SELECT source_name FROM source_tables) AS registered,
    (SELECT count(*) FROM flow_reads r WHERE r.table_name = t.table_name) AS readers,
    (SELECT count(*) FROM current_plans WHERE target = t.table_name) AS writers,
    (SELECT max(captured_at) FROM flow_reads r WHERE r.table_name = t.table_name) AS last_read_at
FROM (
    SELECT table_name FROM flow_reads
    UNION SELECT target FROM current_plans WHERE target IS NOT NULL
    UNION SELECT source_name FROM source_tables
) t
