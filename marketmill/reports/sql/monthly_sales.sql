SELECT
    month,
    count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS customer_count,
    avg(total_payment) AS average_order_value,
    count(review_score) AS reviewed_orders,
    avg(review_score) AS average_review_score,
    sum(total_item_value)::DECIMAL(18, 2) AS item_revenue,
    sum(total_freight)::DECIMAL(18, 2) AS freight,
    sum(total_payment)::DECIMAL(18, 2) AS payments,
    order_count / lag(order_count) OVER (ORDER BY month) - 1 AS order_growth_rate,
    (sum(item_revenue) OVER (ORDER BY month))::DECIMAL(18, 2) AS running_item_revenue
FROM customer_orders
WHERE month IS NOT NULL
GROUP BY month
