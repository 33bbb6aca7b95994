-- One row per product, with all its features.
SELECT
    typed_products.*,
    product_category_name_english,
    product_category_name_english IS NULL AS flag_missing_category_translation,
    count(order_id) AS units_sold,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS customer_count,
    CASE WHEN count(order_id) = 0 THEN 0 ELSE sum(price) END::DECIMAL(18, 2) AS revenue,
    CASE WHEN count(order_id) = 0 THEN 0 ELSE sum(freight_value) END::DECIMAL(18, 2) AS total_freight,
    avg(price) AS average_selling_price,
    avg(freight_value) AS average_freight,
    count(DISTINCT seller_id) AS seller_count,
    count(order_id) - count(price) AS missing_price_count,
    count(order_id) - count(freight_value) AS missing_freight_count,
    avg(review_score) FILTER (first_of_product) AS average_review_score,
    count(review_score) FILTER (first_of_product) AS review_count
FROM typed_products
LEFT JOIN typed_translation USING (product_category_name)
LEFT JOIN sold_units USING (product_id)
GROUP BY ALL
