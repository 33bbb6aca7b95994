SELECT
    order_status,
    count(*) AS order_count,
    sum(total_item_value)::DECIMAL(18, 2) AS item_revenue,
    sum(total_payment)::DECIMAL(18, 2) AS payments,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase
FROM order_details
GROUP BY order_status
