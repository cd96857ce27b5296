-- uses: current_types
WITH RECURSIVE steps AS (SELECT DISTINCT type_name, unnest(super_types) AS super_type FROM current_types),
reach (type_name, ancestor, distance) USING KEY (type_name, ancestor) AS (
    SELECT type_name, super_type, 1 FROM steps
    UNION ALL
    SELECT DISTINCT r.type_name, s.super_type, r.distance + 1
    FROM reach r JOIN steps s ON s.type_name = r.ancestor
    WHERE NOT EXISTS (FROM recurring.reach k WHERE k.type_name = r.type_name AND k.ancestor = s.super_type)
)
SELECT *, ancestor IN (SELECT type_name FROM current_types) AS defined FROM reach
