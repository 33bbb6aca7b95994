SELECT
    customer_unique_id,
    count(*) AS order_count,
    sum(total_payment)::DECIMAL(18, 2) AS observed_spend,
    row_number() OVER (ORDER BY observed_spend DESC NULLS LAST, customer_unique_id) AS position
FROM customer_orders
GROUP BY customer_unique_id
HAVING order_count > 1
