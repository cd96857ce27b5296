-- uses: export_requests
SELECT domain, body FROM export_requests WHERE phase = 3
