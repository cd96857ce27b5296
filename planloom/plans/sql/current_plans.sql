-- uses: valid_captures
SELECT * FROM valid_captures
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY captured_at DESC, capture_id DESC) = 1
