-- One row per person, with all their features.
SELECT
    customer_unique_id,
    count(order_id) AS order_count,
    CASE WHEN order_count = 0 THEN 0 ELSE sum(total_payment) END::DECIMAL(18, 2) AS total_spend,
    avg(total_payment) AS average_order_value,
    coalesce(sum(item_count), 0)::BIGINT AS total_items_purchased,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    avg(delivery_duration_days) AS average_delivery_duration_days,
    avg(review_score) AS average_review_score,
    count(review_score) AS reviewed_order_count,
    count(*) FILTER (has_payments) AS orders_with_payment,
    count(total_payment) AS orders_with_known_payment,
    epoch(last_purchase - first_purchase) / 86400 AS active_period_days,
    order_count > 1 AS is_repeat_customer
FROM (SELECT DISTINCT customer_unique_id FROM raw_customers)
LEFT JOIN order_details USING (customer_unique_id)
GROUP BY customer_unique_id
