-- uses: classic_steps
SELECT domain, qualified_name, entity, count(*)::INT AS node_count, min(pos) AS first_pos, max(pos) AS last_pos
FROM (
    SELECT domain, qualified_name, 'process' AS entity, pos FROM classic_steps
    UNION ALL
    SELECT domain, output_name, 'link', pos FROM classic_steps WHERE pos > 0
)
GROUP BY ALL
HAVING count(*) > 1
