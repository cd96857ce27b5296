-- uses: entity_definitions
SELECT * FROM entity_definitions
WHERE type_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY type_name ORDER BY (submitted_at, doc_id, ordinal, type_idx) DESC) = 1
