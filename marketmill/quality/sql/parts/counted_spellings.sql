-- The rows per categorical column and spelling.
SELECT table_name, column_name, text, folded, n, sum(n) OVER (PARTITION BY table_name, column_name) AS table_rows
FROM (
    SELECT table_name, column_name, text, count(*) AS n
    FROM raw_cells
    WHERE regexp_matches(column_name, '_(status|type|city|state|category_name)$') AND table_name != 'raw_translation'
    GROUP BY ALL
    UNION ALL
    SELECT 'resent_orders', 'order_status', order_status, count(*) FROM resent_orders GROUP BY ALL
)
LEFT JOIN folded_texts ON spelling = text
