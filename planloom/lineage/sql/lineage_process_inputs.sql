-- uses: classic_steps
SELECT domain, pos, (generate_subscripts(input_names, 1) - 1)::INT AS ordinal, qualified_name,
    unnest(input_names) AS dataset_name
FROM classic_steps
