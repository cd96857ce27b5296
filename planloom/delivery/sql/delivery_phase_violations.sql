-- uses: logged_attempts
SELECT a.delivery_id, a.run_id, a.phase, a.sent_at,
    max(b.sent_at + to_milliseconds(coalesce(b.latency_ms, 0))) AS barrier_at
FROM logged_attempts a JOIN logged_attempts b ON b.run_id = a.run_id AND b.phase < a.phase
GROUP BY ALL
HAVING a.sent_at < barrier_at
