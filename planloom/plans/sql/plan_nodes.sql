-- uses: captured_nodes
SELECT capture_id, pos, domain, parent_pos, depth, sibling_idx, kind FROM captured_nodes
