-- Each request once, with its body as JSON if it is strict. DuckDB alone would allow trailing commas and NaN.
SELECT *,
    CASE
        WHEN NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN try_cast(body AS JSON)
    END AS doc
FROM (SELECT DISTINCT * FROM catalog_requests)
