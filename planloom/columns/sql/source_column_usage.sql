-- uses: node_ancestry, sql_tokens, plan_source_columns
WITH mentions AS (
    SELECT DISTINCT domain, pos AS above, kind,
        unnest(regexp_extract_all(text, '(?s)''(?:[^''\\]|\\.?)*''?|(`[^`]*`?|\w+)', 1)) AS column_name
    FROM sql_tokens
),
uses AS (
    SELECT source AS source_name, column_name, domain, kind
    FROM plan_source_columns
    JOIN node_ancestry USING (domain, pos)
    LEFT JOIN (FROM mentions WHERE column_name <> '') USING (domain, above, column_name)
)
SELECT source_name, column_name, count(DISTINCT domain) AS scanned_by,
    count(DISTINCT domain) FILTER (kind = 'Filter') AS filtered_by,
    count(DISTINCT domain) FILTER (kind = 'Project') AS projected_by
FROM (SELECT source_name, unnest(column_names) AS column_name FROM source_tables)
LEFT JOIN uses USING (source_name, column_name)
WHERE column_name IS NOT NULL
GROUP BY ALL
