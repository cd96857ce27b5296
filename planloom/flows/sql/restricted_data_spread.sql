-- uses: source_reach
WITH exposed AS (
    SELECT domain, min(distance) AS distance, first(source_name ORDER BY distance, source_name) AS origin
    FROM source_reach
    WHERE restricted
    GROUP BY domain
)
SELECT *, (
    SELECT min(producer)
    FROM flow_links JOIN exposed f ON f.domain = producer
    WHERE consumer = e.domain AND f.origin = e.origin AND f.distance = e.distance - 1
) AS via
FROM exposed e
