-- uses: parsed_documents
SELECT doc_id, submitted_at, (generate_subscripts(doc -> '$[*]', 1) - 1)::INT AS ordinal,
    unnest(doc -> '$[*]') AS bundle
FROM parsed_documents
WHERE json_type(doc) = 'ARRAY'
