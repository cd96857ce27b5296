-- uses: wanted_types, typedef_registration_waves
WITH placed AS (
    SELECT category, t.type_name,
        if(count(needed) = count(w.wave), coalesce(max(w.wave) + 1, 0), NULL) AS wave
    FROM (SELECT *, unnest(list_append(needs, NULL)) AS needed FROM wanted_types) t
    LEFT JOIN typedef_registration_waves w ON w.type_name = needed
    GROUP BY category, t.type_name
)
SELECT *, if(wave IS NULL, NULL, 200) AS status, if(wave IS NULL, 'held_back', 'created') AS outcome FROM placed
