-- uses: export_requests
SELECT domain, phase, request_key, capture_id FROM export_requests JOIN current_plans USING (domain)
