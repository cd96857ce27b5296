-- uses: sql_tokens
SELECT domain, pos, ordinal,
    coalesce(array_to_string([if(regexp_matches(t, '^[''\d]'), '?', t) FOR t IN tokens], ''), '') AS masked,
    len([t FOR t IN tokens IF regexp_matches(t, '^[''\d]')])::INT AS literals
FROM sql_tokens
