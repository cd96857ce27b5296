WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM car_files
),
records AS (
    SELECT file_id, [
        nullif(if(f LIKE '"%', replace(f[2:-2], '\"', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
    FROM lines
    WHERE trim(line) <> ''
)
SELECT fields[1] AS model, fields[2] AS manufacturer, file_id FROM records
