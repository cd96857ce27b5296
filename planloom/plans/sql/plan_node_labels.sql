-- uses: current_nodes
SELECT domain, pos, sibling_label, unique_label FROM current_nodes
