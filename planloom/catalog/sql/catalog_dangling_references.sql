-- uses: posted_references
SELECT request_id, member, referenced_name,
    if(referenced_name IN (SELECT qualified_name FROM entity_posts), 'posted_later', 'never_posted') AS reason
FROM posted_references r
WHERE NOT EXISTS (
    FROM entity_posts p
    WHERE p.qualified_name = referenced_name AND (p.queued_at, p.request_id) < (r.queued_at, r.request_id)
)
