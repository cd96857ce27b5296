-- uses: current_nodes
SELECT domain, pos, by_name, allow_missing, num_children AS branches FROM current_nodes WHERE kind = 'Union'
