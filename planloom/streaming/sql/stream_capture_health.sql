-- uses: judged_captures
SELECT date_trunc('hour', captured_at) AS window_start, count(*) AS captures, count(reason) AS invalid,
    count(*) FILTER (received_at - captured_at > INTERVAL 1 HOUR) AS late
FROM judged_captures
GROUP BY ALL
