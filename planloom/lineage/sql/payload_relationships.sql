-- uses: export_requests, lineage_relationships
SELECT DISTINCT r.domain, end1, end2, body
FROM lineage_relationships r JOIN export_requests e ON e.domain = r.domain AND request_key = end1 || '>' || end2
