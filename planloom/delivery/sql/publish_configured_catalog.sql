-- uses: export_requests
WITH tokenised AS (
    SELECT *, strpos(request_key, '@') + length(domain) AS first_name_ends,
        regexp_extract_all(body ->> '$.entity.attributes.condition',
            '(?s)`[^`]*`?|''(?:[^''\\]|\\.?)*''?|\d[\w.]*|\w+|.') AS tokens
    FROM export_requests
),
masked AS (
    SELECT domain, phase,
        'meta' || if(phase = 4, request_key[4:first_name_ends] || '>meta' || request_key[first_name_ends + 5:],
            request_key[4:]) AS request_key,
        if(tokens = [], '', array_to_string([if(regexp_matches(t, '^[''\d]'), '?', t) FOR t IN tokens], ''))
            AS condition
    FROM tokenised
)
SELECT domain, phase, request_key,
    CASE WHEN held THEN 'held_back' WHEN length(condition) > 1000 THEN 'refused' ELSE 'delivered' END AS outcome,
    CASE WHEN held THEN 0 WHEN phase = 3 THEN 2 ELSE 1 END AS attempts, condition
FROM (SELECT *, phase > 2 AND max(length(condition)) OVER (PARTITION BY domain) > 1000 AS held FROM masked)
