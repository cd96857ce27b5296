-- uses: entity_posts, relationship_posts
WITH firsts AS (SELECT qualified_name, min(queued_at) AS posted_at FROM entity_posts GROUP BY ALL)
SELECT r.*, if(a.posted_at IS NULL OR b.posted_at IS NULL, 'waiting', 'linked') AS state,
    if(state = 'linked', greatest(first_queued_at, a.posted_at, b.posted_at), NULL) AS linked_at
FROM (SELECT type_name, end1, end2, min(queued_at) AS first_queued_at FROM relationship_posts GROUP BY ALL) r
LEFT JOIN firsts a ON a.qualified_name = end1
LEFT JOIN firsts b ON b.qualified_name = end2
