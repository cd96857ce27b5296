-- uses: current_nodes
SELECT domain, pos, condition FROM current_nodes WHERE kind = 'Filter'
