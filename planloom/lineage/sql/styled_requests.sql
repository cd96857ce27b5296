-- uses: styled_steps
-- All requests of both styles, with the bodies spelled out as text.
WITH steps AS (
    SELECT *,
        '{"typeName":"lin_spark_process_type","uniqueAttributes":{"qualifiedName":' AS process_opening,
        '{"typeName":"lin_spark_data_type","uniqueAttributes":{"qualifiedName":' AS dataset_opening,
        CASE
            WHEN kind = 'Filter' THEN '"condition":' || to_json(condition) || ','
            WHEN kind = 'Union' THEN concat('"isAll":' || allow_missing || ',', '"byName":' || by_name || ',')
            WHEN kind IN ('Project', 'LocalRelation', 'LogicalRelation')
                THEN '"columns":' || to_json("columns") || ','
        END AS details
    FROM styled_steps
),
datasets AS (
    SELECT style, domain, if(pos = 0, -1, pos) AS pos, output_name AS name FROM steps
    UNION ALL
    SELECT style, domain, 0, 'lin_spark_data_input@' || domain FROM steps WHERE pos = 0
),
requests AS (
    SELECT style, domain, 1 AS phase, pos, name AS request_key,
        '{"entity":{"typeName":"lin_spark_data_type","attributes":{"domain":' || to_json(domain)
            || ',"qualifiedName":' || to_json(name) || ',"name":' || to_json(name)
            || ',"description":"dataset"}}}' AS body
    FROM datasets
    UNION ALL
    SELECT style, domain, 2, pos, qualified_name,
        '{"entity":{"typeName":"' || type_name || '","attributes":{"qualifiedName":' || to_json(qualified_name)
            || ',"name":' || to_json(name) || ',"description":"process",' || coalesce(details, '')
            || '"inputs":[' || array_to_string([dataset_opening || to_json(i) || '}}' FOR i IN input_names], ',')
            || '],"outputs":[' || dataset_opening || to_json(output_name) || '}}]}}}'
    FROM steps
    UNION ALL
    SELECT style, domain, 3, 0, 'lin_spark_flow@' || domain AS flow,
        '{"entity":{"typeName":"lin_spark_flow_type","attributes":{"domain":' || to_json(domain)
            || ',"qualifiedName":' || to_json(flow) || ',"name":' || to_json(flow)
            || ',"description":"flow","relatedEntities":['
            || string_agg(process_opening || to_json(qualified_name) || '}}', ',' ORDER BY pos) || ']}}}'
    FROM steps
    GROUP BY style, domain
    UNION ALL
    SELECT style, domain, 4, pos, parent_name || '>' || qualified_name,
        '{"typeName":"lin_x_lin","end2":' || process_opening || to_json(qualified_name)
            || '}},"end1":' || process_opening || to_json(parent_name) || '}}}'
    FROM steps
    WHERE pos > 0
),
last_of_key AS (SELECT * FROM requests QUALIFY pos = max(pos) OVER (PARTITION BY style, domain, request_key))
SELECT style, domain, (row_number() OVER (PARTITION BY style, domain ORDER BY phase, pos) - 1)::INT AS seq,
    phase, if(phase = 4, 'relationship', 'entity') AS endpoint, request_key, body
FROM last_of_key
