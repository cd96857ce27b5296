-- uses: export_requests
SELECT domain, request_key AS qualified_name, body FROM export_requests WHERE phase = 1
