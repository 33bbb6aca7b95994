SELECT
    product_id,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    category,
    avg(price) AS average_price,
    sum(price)::DECIMAL(18, 2) AS item_revenue,
    avg(review_score) FILTER (first_of_product) AS average_review_score,
    count(review_score) FILTER (first_of_product) AS reviewed_orders
FROM sold_units
WHERE order_status = 'delivered'
GROUP BY ALL
