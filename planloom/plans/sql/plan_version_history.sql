-- uses: valid_captures
WITH marked AS (
    SELECT *, nodes IS DISTINCT FROM lag(nodes) OVER in_order AS is_start
    FROM valid_captures
    WINDOW in_order AS (PARTITION BY domain ORDER BY captured_at, capture_id)
),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY domain ORDER BY captured_at, capture_id)::INT AS version
    FROM marked
)
SELECT domain, version, min(capture_id) FILTER (is_start) AS first_capture_id, min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY domain ORDER BY version) AS valid_to, count(*) AS captures
FROM numbered
GROUP BY domain, version
