-- uses: classic_steps
SELECT domain, 'lin_spark_data_' || role || '@' || domain AS qualified_name, role
FROM (SELECT domain, unnest(['input', 'output']) AS role FROM classic_steps WHERE pos = 0)
