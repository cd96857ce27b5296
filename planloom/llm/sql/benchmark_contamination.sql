WITH worded AS (
    SELECT doc_id, NULL AS item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents
    UNION ALL
    SELECT NULL, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') FROM benchmark
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id, item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded JOIN widths ON item_id IS NULL OR width = least(len(words), 5)
), wanted AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM shingles WHERE item_id IS NOT NULL
)
SELECT doc_id, wanted.item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM wanted JOIN shingles USING (shingle) WHERE doc_id IS NOT NULL
GROUP BY doc_id, wanted.item_id, n_shingles HAVING containment >= 0.8
