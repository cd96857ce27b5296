-- uses: classic_steps
SELECT domain, 'lin_spark_flow@' || domain AS qualified_name, count(*)::INT AS member_count,
    string_agg(classic_steps.qualified_name, ',' ORDER BY pos) AS members
FROM classic_steps
GROUP BY domain
