-- Twelve headline figures over all orders, in one row.
WITH persons AS (
    SELECT count(*) > 1 AS repeats FROM {order_metrics} GROUP BY customer_unique_id
)
SELECT
    count(*) AS order_count,
    (SELECT count(repeats) FROM persons) AS customer_count,
    CAST(sum(total_item_value) AS decimal(18, 2)) AS item_revenue,
    CAST(sum(total_freight) AS decimal(18, 2)) AS freight,
    CAST(sum(total_payment) AS decimal(18, 2)) AS payments,
    try_divide(double(sum(total_payment)), count(total_payment)) AS average_order_value,
    count(total_payment) AS known_payment_orders,
    mean(review_score) AS average_review_score,
    count(review_score) AS reviewed_orders,
    try_divide(count_if(is_late), count(is_late)) AS late_delivery_rate,
    count(is_late) AS known_delivery_outcomes,
    (SELECT try_divide(count_if(repeats), count(repeats)) FROM persons) AS repeat_customer_rate
FROM {order_metrics}
