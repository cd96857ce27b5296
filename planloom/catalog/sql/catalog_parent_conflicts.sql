-- uses: relationship_posts
SELECT end2 AS child, count(DISTINCT end1) AS parents, last(end1 ORDER BY queued_at, request_id) AS latest_parent,
    max(parents_in_run) > 1 AS within_run
FROM (
    SELECT *, count(DISTINCT end1) OVER (PARTITION BY end2, run_id) AS parents_in_run
    FROM relationship_posts
    WHERE type_name = 'lin_x_lin'
)
GROUP BY end2
HAVING parents > 1
