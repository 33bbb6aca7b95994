SELECT
    seller_id,
    count(*) AS units,
    sum(price)::DECIMAL(18, 2) AS item_revenue,
    sum(freight_value)::DECIMAL(18, 2) AS freight,
    count(DISTINCT order_id) AS order_count,
    avg(delivery_duration_days) FILTER (first_of_seller) AS average_delivery_days,
    avg(is_late::INTEGER) FILTER (first_of_seller) AS late_delivery_rate,
    count(is_late) FILTER (first_of_seller) AS known_delivery_outcomes,
    avg(review_score) FILTER (first_of_seller) AS average_review_score,
    seller_city,
    seller_state
FROM sold_units
LEFT JOIN typed_sellers USING (seller_id)
GROUP BY ALL
