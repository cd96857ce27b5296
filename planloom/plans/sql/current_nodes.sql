-- uses: captured_nodes, current_plans
SELECT * FROM captured_nodes SEMI JOIN current_plans USING (capture_id)
