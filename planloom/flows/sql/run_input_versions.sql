-- uses: valid_captures
SELECT r.capture_id, source, w.capture_id AS writer_capture_id, w.domain AS writer_domain,
    (epoch_us(r.captured_at) - epoch_us(w.captured_at)) // 1000000 AS age_seconds
FROM (SELECT DISTINCT capture_id, captured_at, unnest(nodes).source AS source FROM valid_captures) r
LEFT JOIN valid_captures w ON w.target = source AND w.captured_at < r.captured_at
WHERE source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.capture_id, source ORDER BY w.captured_at DESC, w.capture_id DESC) = 1
