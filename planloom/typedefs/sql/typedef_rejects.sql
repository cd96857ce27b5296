-- uses: parsed_documents
SELECT doc_id, team, if(doc IS NULL, 'malformed', 'not_array') AS reason
FROM parsed_documents
WHERE json_type(doc) IS DISTINCT FROM 'ARRAY'
