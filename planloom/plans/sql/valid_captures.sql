-- uses: judged_captures
SELECT * EXCLUDE (reason) FROM judged_captures WHERE reason IS NULL
