SELECT
    category,
    count(*) AS units,
    count(*) FILTER (first_of_category) AS order_count,
    sum(price)::DECIMAL(18, 2) AS item_revenue,
    sum(freight_value)::DECIMAL(18, 2) AS freight,
    avg(review_score) FILTER (first_of_category) AS average_review_score,
    count(review_score) FILTER (first_of_category) AS reviewed_orders,
    dense_rank() OVER (ORDER BY item_revenue DESC NULLS LAST)::INTEGER AS revenue_rank
FROM sold_units
GROUP BY category
