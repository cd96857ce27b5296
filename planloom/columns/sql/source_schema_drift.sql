-- uses: current_nodes
WITH scans AS (
    SELECT * FROM current_nodes JOIN source_tables ON source_name = source WHERE kind = 'LogicalRelation'
),
scanned AS (SELECT domain, pos, unnest("columns") AS column_name, source_name FROM scans),
listed AS (SELECT domain, pos, unnest(column_names) AS column_name, source_name FROM scans)
SELECT *, 'not_registered' AS drift FROM (FROM scanned EXCEPT FROM listed) WHERE column_name IS NOT NULL
UNION ALL
SELECT *, 'not_scanned' FROM (FROM listed EXCEPT FROM scanned) WHERE column_name IS NOT NULL
