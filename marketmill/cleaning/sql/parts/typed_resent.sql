-- The later export of the orders, with typed times.
SELECT
    order_id, customer_id, order_status,
    try_cast(regexp_extract(COLUMNS('^.*_(?:timestamp|at|date)$'),
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS "\0"
FROM resent_orders
