-- uses: current_types
WITH RECURSIVE needs AS (
    SELECT * FROM (SELECT type_name, unnest(super_types) AS needed FROM current_types)
    WHERE needed NOT IN ('DataSet', 'Process')
),
done (type_name, wave) USING KEY (type_name) AS (
    SELECT type_name, 0 FROM current_types ANTI JOIN needs USING (type_name)
    UNION ALL
    SELECT DISTINCT n.type_name, d.wave + 1
    FROM done d JOIN needs n ON n.needed = d.type_name
    WHERE n.type_name NOT IN (
        SELECT o.type_name FROM needs o ANTI JOIN recurring.done k ON k.type_name = o.needed
    )
)
SELECT type_name, wave FROM current_types LEFT JOIN done USING (type_name)
