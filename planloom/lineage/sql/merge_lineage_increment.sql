-- uses: captured_nodes, current_plans
WITH first_load AS (
    SELECT capture_id FROM valid_captures
    WHERE received_at < TIMESTAMP '2025-03-16'
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY captured_at DESC, capture_id DESC) = 1
),
children AS (
    SELECT capture_id, parent_pos, list(unique_label ORDER BY pos) AS labels FROM captured_nodes GROUP BY ALL
),
processes AS (
    SELECT n.capture_id, n.domain, 'lin_' || n.kind || '_' || n.unique_label || '@' || n.domain AS qualified_name,
        to_json((n."columns", n.condition, n.by_name, n.allow_missing, p.unique_label, c.labels))::VARCHAR
            AS content
    FROM captured_nodes n
    LEFT JOIN captured_nodes p ON p.capture_id = n.capture_id AND p.pos = n.parent_pos
    LEFT JOIN children c ON c.capture_id = n.capture_id AND c.parent_pos = n.pos
),
earlier AS (SELECT * FROM processes SEMI JOIN first_load USING (capture_id)),
later AS (SELECT * FROM processes SEMI JOIN current_plans USING (capture_id))
SELECT domain, qualified_name,
    CASE
        WHEN earlier.content IS NULL THEN 'insert'
        WHEN later.content IS NULL THEN 'delete'
        WHEN earlier.content = later.content THEN 'unchanged'
        ELSE 'update'
    END AS action,
    current_plans.capture_id
FROM earlier FULL JOIN later USING (domain, qualified_name) JOIN current_plans USING (domain)
