WITH later AS (
    SELECT order_id, count(*) AS resent_rows FROM resent_orders GROUP BY order_id
),
changes AS (
    SELECT order_id, list(DISTINCT name ORDER BY name) AS names
    FROM raw_orders UNPIVOT INCLUDE NULLS (before FOR name IN (COLUMNS(* EXCLUDE (order_id))))
    JOIN (FROM resent_orders UNPIVOT INCLUDE NULLS (after FOR name IN (COLUMNS(* EXCLUDE (order_id)))))
        USING (order_id, name)
    WHERE before IS DISTINCT FROM after
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN later.resent_rows > 1 THEN 'repeated_key'
        WHEN later.resent_rows IS NULL THEN 'removed'
        WHEN order_status IS NULL THEN 'added'
        WHEN names IS NOT NULL THEN 'changed'
    END AS outcome,
    coalesce(later.resent_rows, 0) AS resent_rows,
    CASE WHEN outcome = 'changed' THEN names ELSE [] END AS changed_columns
FROM raw_orders
FULL JOIN later USING (order_id)
LEFT JOIN changes USING (order_id)
WHERE outcome IS NOT NULL
