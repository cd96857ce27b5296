-- uses: posted_references
WITH RECURSIVE last_posts AS (
    SELECT qualified_name, last(request_id ORDER BY queued_at, request_id) AS request_id
    FROM entity_posts
    GROUP BY qualified_name
),
edges AS MATERIALIZED (
    SELECT if(member = 'inputs', referenced_name, qualified_name) AS src,
        if(member = 'inputs', qualified_name, referenced_name) AS dst
    FROM last_posts JOIN posted_references USING (request_id)
    WHERE member IN ('inputs', 'outputs')
),
names AS (SELECT src AS qualified_name FROM edges UNION SELECT dst FROM edges),
reach (qualified_name, hops) USING KEY (qualified_name) AS (
    SELECT qualified_name, 0 FROM names WHERE starts_with(qualified_name, 'lin_spark_data_output@')
    UNION ALL
    SELECT DISTINCT src, hops + 1
    FROM reach JOIN edges ON dst = qualified_name
    WHERE src NOT IN (SELECT qualified_name FROM recurring.reach)
)
SELECT * FROM names LEFT JOIN reach USING (qualified_name)
