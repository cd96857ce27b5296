-- uses: valid_captures
SELECT domain, first(capture_id ORDER BY captured_at, capture_id) AS first_capture_id,
    min(captured_at) AS first_seen_at, max(captured_at) AS last_seen_at, count(*) AS captures
FROM valid_captures
GROUP BY domain, nodes
