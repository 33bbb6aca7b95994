-- Every text that should be a time and is none.
SELECT *
FROM raw_cells
WHERE regexp_matches(column_name, '_(timestamp|at|date)$') AND text IS NOT NULL
    AND try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) IS NULL
