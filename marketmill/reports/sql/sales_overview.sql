WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY population, customer_unique_id) AS persons_orders
    FROM (
        SELECT 'all' AS population, * FROM customer_orders
        UNION ALL
        SELECT 'delivered', * FROM customer_orders WHERE order_status = 'delivered'
    )
)
SELECT
    population,
    count(order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS customer_count,
    sum(total_item_value)::DECIMAL(18, 2) AS item_revenue,
    sum(total_freight)::DECIMAL(18, 2) AS freight,
    sum(total_payment)::DECIMAL(18, 2) AS payments,
    avg(total_payment) AS average_order_value,
    count(total_payment) AS known_payment_orders,
    avg(review_score) AS average_review_score,
    count(review_score) AS reviewed_orders,
    avg(is_late::INTEGER) AS late_delivery_rate,
    count(is_late) AS known_delivery_outcomes,
    count(DISTINCT customer_unique_id) FILTER (persons_orders > 1) / nullif(customer_count, 0) AS repeat_customer_rate
FROM (VALUES ('all'), ('delivered'), ('none')) AS populations(population)
LEFT JOIN members USING (population)
GROUP BY population
