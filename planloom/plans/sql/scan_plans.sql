-- uses: current_plans
SELECT domain, capture_id, captured_at, target, len(nodes)::INT AS node_count FROM current_plans
