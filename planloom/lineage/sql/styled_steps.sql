-- uses: node_ancestry
-- The kept nodes of each current plan in both styles, with their names and the datasets around them.
WITH kept AS (
    SELECT 'lossless' AS style, *, unique_label AS label FROM current_nodes
    UNION ALL
    SELECT 'classic', *, sibling_label
    FROM current_nodes ANTI JOIN (
        SELECT a.domain, a.pos
        FROM node_ancestry a JOIN current_nodes n ON n.domain = a.domain AND n.pos = a.above
        WHERE n.kind NOT IN ('Project', 'Filter', 'Union', 'LocalRelation', 'LogicalRelation')
    ) dropped USING (domain, pos)
),
named AS (
    SELECT c.*,
        'lin_' || c.kind || '_' || c.label || '@' || c.domain AS qualified_name,
        'lin_' || p.kind || '_' || p.label || '@' || c.domain AS parent_name,
        'lin_spark_data_' || coalesce(p.label || '-' || c.label, 'output') || '@' || c.domain AS output_name
    FROM kept c LEFT JOIN kept p ON p.style = c.style AND p.domain = c.domain AND p.pos = c.parent_pos
),
links AS (
    SELECT style, domain, parent_pos AS pos, list(output_name ORDER BY named.pos) AS link_names
    FROM named
    GROUP BY style, domain, parent_pos
)
SELECT named.*,
    coalesce(len(link_names), 0)::INT AS kept_children,
    coalesce(link_names, ['lin_spark_data_input@' || domain]) AS input_names,
    'lin_spark_' || CASE
        WHEN kind IN ('Project', 'Filter', 'Union') THEN lower(kind)
        WHEN kind IN ('LocalRelation', 'LogicalRelation') THEN kind
        ELSE 'process'
    END || '_type' AS type_name,
    CASE
        WHEN kind IN ('Project', 'Filter', 'Union') THEN 'lin_' || lower(kind) || '_' || label
        WHEN kind = 'LocalRelation' THEN 'lin_local_relation_' || label || '@' || domain
        WHEN kind = 'LogicalRelation' THEN 'lin_logicalRelation_' || label || '@' || domain
        ELSE 'lin_' || kind || '_' || label
    END AS name
FROM named LEFT JOIN links USING (style, domain, pos)
