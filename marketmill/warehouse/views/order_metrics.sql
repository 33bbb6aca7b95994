-- One row per order with a customer record: its totals, review and delivery outcome.
-- Items, payments and reviews are stacked, not joined to each other, so none multiplies another.
WITH activity AS (
    SELECT order_id, 'item' AS kind, price AS amount, freight_value, NULL AS review_score, NULL AS has_comment
    FROM {order_items}
    UNION ALL
    SELECT order_id, 'payment', payment_value, NULL, NULL, NULL FROM {order_payments}
    UNION ALL
    SELECT order_id, 'review', NULL, NULL, review_score, has_comment FROM {order_reviews}
),
per_order AS (
    SELECT
        order_id,
        sum(amount) FILTER (WHERE kind = 'item') AS goods,
        sum(freight_value) AS freight,
        count_if(kind = 'item') AS units,
        sum(amount) FILTER (WHERE kind = 'payment') AS paid,
        count_if(kind = 'payment') AS payments,
        max(review_score) AS review_score,
        max(has_comment) AS has_comment
    FROM activity
    GROUP BY order_id
)
SELECT
    orders.*,
    customers.* EXCEPT (customer_id),
    CAST(goods AS decimal(18, 2)) AS total_item_value,
    CAST(freight AS decimal(18, 2)) AS total_freight,
    zeroifnull(units) AS item_count,
    CAST(paid AS decimal(18, 2)) AS total_payment,
    zeroifnull(payments) AS payment_count,
    review_score,
    has_comment,
    bigint(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_duration_days,
    datediff(order_delivered_customer_date, order_estimated_delivery_date) AS delivery_delay_days,
    delivery_delay_days > 0 AS is_late
FROM {orders} AS orders
JOIN {customers} AS customers ON customers.customer_id = orders.customer_id
LEFT JOIN per_order ON per_order.order_id = orders.order_id
