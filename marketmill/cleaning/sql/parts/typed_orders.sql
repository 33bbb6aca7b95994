-- The cleaned orders.
SELECT
    *,
    coalesce(order_delivered_carrier_date < order_approved_at, false) AS flag_carrier_before_approval,
    coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS flag_delivery_before_carrier,
    order_status = 'delivered' AND (
        order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL
    ) AS flag_delivered_missing_date
FROM (
    SELECT
        order_id, customer_id, order_status,
        try_cast(regexp_extract(COLUMNS('^.*_(?:timestamp|at|date)$'),
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS "\0"
    FROM raw_orders
)
