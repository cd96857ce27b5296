-- uses: logged_attempts
WITH bad_slots AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, sent_at) AS slot, count(*) AS attempts,
        count(*) FILTER (status IS NULL OR status >= 500) AS failures
    FROM logged_attempts
    GROUP BY slot
    HAVING failures >= 5 AND 2 * failures >= attempts
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTES AS ended_at,
    sum(attempts)::BIGINT AS attempts, sum(failures)::BIGINT AS failures
FROM (SELECT *, slot - to_minutes(10 * row_number() OVER (ORDER BY slot)) AS series FROM bad_slots)
GROUP BY series
