-- uses: classic_steps
SELECT domain, pos AS child_pos, 'lin_x_lin' AS type_name, parent_name AS end1, qualified_name AS end2
FROM classic_steps
WHERE pos > 0
