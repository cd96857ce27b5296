-- uses: styled_steps
WITH steps AS (SELECT * FROM styled_steps WHERE style = 'lossless')
SELECT domain, 'read' AS edge_type, unnest(input_names) AS from_name, qualified_name AS to_name FROM steps
UNION ALL
SELECT domain, 'write', qualified_name, output_name FROM steps
UNION ALL
SELECT domain, 'contains', parent_name, qualified_name FROM steps WHERE pos > 0
UNION ALL
SELECT domain, 'member', 'lin_spark_flow@' || domain, qualified_name FROM steps
