-- uses: logged_attempts
SELECT capture_id, c.domain, first(delivery_id ORDER BY sent_at, delivery_id) AS delivery_id,
    min(epoch_us(sent_at) - epoch_us(captured_at)) // 1000000 AS lag_seconds
FROM plan_captures c
LEFT JOIN (SELECT * FROM logged_attempts WHERE phase = 3 AND status BETWEEN 200 AND 299) a
    ON a.domain = c.domain AND sent_at >= captured_at
WHERE c.domain IS NOT NULL
GROUP BY capture_id, c.domain
