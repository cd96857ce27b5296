-- uses: flow_links
WITH RECURSIVE neighbours AS (
    SELECT producer AS a, consumer AS b FROM flow_links UNION SELECT consumer, producer FROM flow_links
),
smallest (domain, component) USING KEY (domain) AS (
    SELECT domain, domain FROM current_plans
    UNION ALL
    SELECT b, min(s.component)
    FROM smallest s JOIN neighbours ON a = s.domain JOIN recurring.smallest k ON k.domain = b
    WHERE s.component < k.component
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
