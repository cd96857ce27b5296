-- uses: captured_nodes
WITH pairs AS (
    SELECT domain, capture_id,
        lag(capture_id) OVER (PARTITION BY domain ORDER BY captured_at, capture_id) AS previous_capture_id
    FROM valid_captures
    QUALIFY previous_capture_id IS NOT NULL
),
contents AS (
    SELECT capture_id AS id, kind, unique_label AS label,
        to_json((num_children, "columns", condition, by_name, allow_missing, source))::VARCHAR AS content
    FROM captured_nodes
),
later AS (SELECT pairs.*, kind, label, content FROM pairs JOIN contents ON id = capture_id),
earlier AS (SELECT pairs.*, kind, label, content FROM pairs JOIN contents ON id = previous_capture_id)
SELECT capture_id, kind, label, domain, previous_capture_id,
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'edited' END
        AS change
FROM later FULL JOIN earlier USING (capture_id, kind, label, domain, previous_capture_id)
WHERE later.content IS DISTINCT FROM earlier.content
