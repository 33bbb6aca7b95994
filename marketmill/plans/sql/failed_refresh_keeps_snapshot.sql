WITH gate(check_name, finding_count) AS (
    SELECT 'null_key', count(*) - count(order_id) FROM resent_orders
    UNION ALL SELECT 'unique_values', count(*) - count(DISTINCT [order_id]) FROM resent_orders
    UNION ALL SELECT 'null_foreign_key', count(*) - count(customer_id) FROM resent_orders
    UNION ALL SELECT 'referential_integrity', count(customer_id) FROM resent_orders ANTI JOIN raw_customers
        USING (customer_id)
    UNION ALL SELECT 'orphaned_items', count(*) FROM raw_items ANTI JOIN resent_orders USING (order_id)
    UNION ALL SELECT 'unparsable_time', count(DISTINCT line)
    FROM (SELECT row_number() OVER () AS line, * FROM resent_orders)
    UNPIVOT (text FOR step IN (COLUMNS('_(timestamp|at|date)$')))
    WHERE try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) IS NULL
),
verdicts AS (
    SELECT *, max(finding_count) OVER () = 0 AS passed FROM gate
)
SELECT
    check_name,
    finding_count,
    CASE WHEN passed THEN 2 ELSE 1 END AS current_snapshot,
    CASE WHEN passed THEN (SELECT count(*) FROM resent_orders)
        ELSE (SELECT count(*) FROM raw_orders) END AS current_rows
FROM verdicts
