-- uses: node_ancestry
WITH sizes AS (SELECT domain, above AS pos, count(*) AS size FROM node_ancestry GROUP BY ALL HAVING size > 1),
subplans AS (SELECT domain, pos, nodes[pos + 1:pos + size] AS subplan FROM sizes JOIN current_plans USING (domain))
SELECT min(domain) AS first_domain, first(pos ORDER BY domain, pos) AS first_pos, subplan[1].kind AS root_kind,
    len(subplan)::INT AS node_count, count(DISTINCT domain) AS domains, count(*) AS occurrences
FROM subplans
GROUP BY subplan
HAVING domains > 1
