-- uses: entity_posts
SELECT run_id, qualified_name, count(*) AS posts, count(DISTINCT body) AS bodies, bodies > 1 AS overwritten,
    last(request_id ORDER BY seq, request_id) AS last_request_id
FROM entity_posts
GROUP BY run_id, qualified_name
HAVING posts > 1
