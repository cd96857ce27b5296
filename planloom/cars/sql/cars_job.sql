-- uses: scan_local_relation
SELECT *, TIMESTAMP '2025-04-01' AS processedDDTM FROM scan_local_relation WHERE manufacturer <> 'Audi'
