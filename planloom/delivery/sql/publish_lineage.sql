-- uses: export_requests
SELECT domain, phase, request_key, endpoint,
    if(length(body ->> '$.entity.attributes.condition') > 1000, 413, 200) AS status
FROM export_requests
