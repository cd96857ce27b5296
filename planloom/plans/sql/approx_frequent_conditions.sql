-- uses: valid_captures
SELECT node.condition, count(*) AS occurrences
FROM (SELECT unnest(nodes) AS node FROM valid_captures)
WHERE node.kind = 'Filter' AND node.condition IS NOT NULL
GROUP BY node.condition
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
