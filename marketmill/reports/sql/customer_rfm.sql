SELECT
    customer_unique_id,
    count(*) AS frequency,
    max(order_purchase_timestamp) AS last_purchase,
    sum(total_payment)::DECIMAL(18, 2) AS monetary,
    (date_diff('day', last_purchase, max(last_purchase) OVER ()) + 1)::INTEGER AS recency_days
FROM customer_orders
WHERE month IS NOT NULL
GROUP BY customer_unique_id
