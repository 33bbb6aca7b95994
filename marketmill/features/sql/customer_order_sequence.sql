SELECT
    order_id, customer_id, order_status, order_purchase_timestamp, customer_unique_id,
    total_item_value, total_freight, item_count, total_payment, payment_count,
    row_number() OVER history AS customer_order_number,
    (sum(total_payment) OVER history)::DECIMAL(18, 2) AS customer_running_payment
FROM customer_orders
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS FIRST, order_id)
