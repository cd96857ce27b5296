-- uses: plan_filter_conditions, plan_project_columns
-- Each condition and projected expression cut into quoted names, strings, numbers, words and single signs.
SELECT *, regexp_extract_all(text, '(?s)`[^`]*`?|''(?:[^''\\]|\\.?)*''?|\d[\w.]*|\w+|.') AS tokens
FROM (
    SELECT domain, pos, 'Filter' AS kind, 0 AS ordinal, condition AS text FROM plan_filter_conditions
    UNION ALL
    SELECT domain, pos, 'Project', ordinal, expression FROM plan_project_columns
)
WHERE text IS NOT NULL
