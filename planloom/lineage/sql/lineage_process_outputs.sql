-- uses: classic_steps
SELECT domain, pos, qualified_name, output_name AS dataset_name FROM classic_steps
