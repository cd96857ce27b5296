-- uses: logged_attempts
SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(back) AS window_start, endpoint,
    count(*) AS attempts, count(*) FILTER (NOT is_acknowledged) AS errors, errors / attempts AS error_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM logged_attempts)
GROUP BY window_start, endpoint
