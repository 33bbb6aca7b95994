WITH cells AS (
    SELECT * FROM raw_cells
    UNION ALL
    SELECT 'resent_orders', column_name, 'VARCHAR', text
    FROM resent_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    CASE WHEN column_name LIKE '%zip%' THEN 'string' WHEN column_name LIKE '%weight%' THEN 'double' ELSE 'timestamp' END
        AS expected_type,
    CASE WHEN replace(lower(min(kind)), 'varchar', 'string') = expected_type THEN 'ok' ELSE 'data_type' END AS outcome,
    count(text) FILTER (
        regexp_matches(column_name, '_(timestamp|at|date)$')
        AND try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) IS NULL
    ) AS bad_rows
FROM cells
WHERE regexp_matches(column_name, '_(timestamp|at|date|prefix|weight_g)$')
GROUP BY table_name, column_name
UNION ALL
SELECT 'raw_products', 'product_name_length', 'double', 'missing_column', count(*) FROM raw_products
