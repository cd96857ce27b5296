-- uses: flow_links
WITH RECURSIVE feeds AS (SELECT producer, consumer FROM flow_links WHERE producer <> consumer),
done (domain, wave) USING KEY (domain) AS (
    SELECT domain, 0 FROM current_plans ANTI JOIN feeds ON consumer = domain
    UNION ALL
    SELECT DISTINCT consumer, wave + 1
    FROM done JOIN feeds ON producer = domain
    WHERE consumer NOT IN (SELECT o.consumer FROM feeds o ANTI JOIN recurring.done k ON k.domain = o.producer)
)
SELECT domain, (SELECT count(*) FROM feeds WHERE consumer = domain) AS feeders, wave
FROM current_plans LEFT JOIN done USING (domain)
