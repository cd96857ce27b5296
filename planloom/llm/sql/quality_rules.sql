-- uses: document_words
WITH triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS triple
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
), host_lines AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS host_docs, unnest(string_split(text, chr(10))) AS line
    FROM documents
), unspaced AS (
    SELECT *, regexp_replace(line, '[\x20\x09-\x0D]', '', 'g') AS letters FROM host_lines WHERE letters <> ''
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, regexp_replace(lower(letters), '[0-9]', '0', 'g')) AS n
    FROM unspaced
), line_totals AS (
    SELECT doc_id, sum(length(letters)) AS chars, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (n > 5 AND 100 * n > host_docs) AS n_boilerplate_lines,
        2 * sum(length(letters)) FILTER (n > 5 AND 100 * n > host_docs) > chars AS depleted
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed,
    NOT base_failed AND depleted IS NOT TRUE AS kept,
    coalesce(n_boilerplate_lines, 0) AS n_boilerplate_lines, depleted IS TRUE AS depleted
FROM document_words LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
