-- uses: flow_links
-- The fewest feeds from each flow to each flow that it reaches, itself included if it lies on a cycle.
WITH RECURSIVE reach (upstream, domain, hops) USING KEY (upstream, domain) AS (
    SELECT producer, consumer, 1 FROM flow_links
    UNION ALL
    SELECT DISTINCT r.upstream, consumer, r.hops + 1
    FROM reach r JOIN flow_links ON producer = r.domain
    WHERE NOT EXISTS (FROM recurring.reach k WHERE k.upstream = r.upstream AND k.domain = consumer)
)
SELECT * FROM reach
