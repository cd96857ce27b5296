-- uses: type_entries
SELECT * FROM type_entries
QUALIFY 1 = row_number() OVER (PARTITION BY category, type_name ORDER BY (submitted_at, doc_id, ordinal, type_idx) DESC)
