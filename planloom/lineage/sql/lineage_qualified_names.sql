-- uses: classic_steps
SELECT domain, pos, qualified_name FROM classic_steps
