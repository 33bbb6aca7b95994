SELECT
    customer_state,
    count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS customer_count,
    avg(delivery_duration_days) AS average_delivery_days,
    avg(is_late::INTEGER) AS late_delivery_rate,
    count(is_late) AS known_delivery_outcomes,
    avg(review_score) AS average_review_score,
    sum(total_item_value)::DECIMAL(18, 2) AS item_revenue,
    sum(total_freight)::DECIMAL(18, 2) AS freight
FROM customer_orders
GROUP BY customer_state
