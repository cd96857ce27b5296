-- uses: judged_captures
SELECT capture_id, domain, reason FROM judged_captures WHERE reason IS NOT NULL
