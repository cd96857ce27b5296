-- uses: classic_steps
SELECT domain, qualified_name, pos, type_name, name,
    if(kind = 'Filter', condition, NULL) AS condition,
    if(kind = 'Union', by_name, NULL) AS by_name,
    if(kind = 'Union', allow_missing, NULL) AS allow_missing,
    if(kind IN ('Filter', 'Union'), NULL, len("columns"))::INT AS column_count,
    output_name
FROM classic_steps
QUALIFY pos = max(pos) OVER (PARTITION BY domain, qualified_name)
