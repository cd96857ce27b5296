-- uses: classic_steps
SELECT domain, parent_pos, pos AS child_pos, output_name AS qualified_name FROM classic_steps WHERE pos > 0
