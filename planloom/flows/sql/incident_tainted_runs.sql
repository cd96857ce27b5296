-- uses: plan_version_history, run_input_versions
WITH RECURSIVE versioned AS (
    SELECT r.capture_id, arg_max(first_capture_id, (valid_from, first_capture_id)) AS first_capture_id
    FROM valid_captures r
    JOIN plan_version_history v ON v.domain = r.domain AND (valid_from, first_capture_id) <= (captured_at, capture_id)
    GROUP BY r.capture_id
),
tainted (capture_id, hops, incident_capture_id) USING KEY (capture_id) AS (
    SELECT capture_id, 0, first_capture_id FROM versioned
    WHERE first_capture_id IN (SELECT capture_id FROM change_reviews WHERE incident)
    UNION ALL
    SELECT i.capture_id, min(t.hops) + 1, min(t.incident_capture_id)
    FROM tainted t JOIN run_input_versions i ON i.writer_capture_id = t.capture_id
    WHERE i.capture_id NOT IN (SELECT capture_id FROM recurring.tainted)
    GROUP BY i.capture_id
),
runs AS (
    SELECT *, target IS NOT NULL
        AND row_number() OVER (PARTITION BY target ORDER BY captured_at DESC, capture_id DESC) = 1 AS needs_rerun
    FROM valid_captures
)
SELECT capture_id, domain, target, hops, incident_capture_id, needs_rerun FROM tainted JOIN runs USING (capture_id)
