-- The items of known orders. Each `first_of_` flag marks one unit per order and product, seller or category.
SELECT
    *,
    row_number() OVER (PARTITION BY order_id, product_id) = 1 AS first_of_product,
    row_number() OVER (PARTITION BY order_id, seller_id) = 1 AS first_of_seller,
    row_number() OVER (PARTITION BY order_id, category) = 1 AS first_of_category
FROM (
    SELECT
        raw_items.* EXCLUDE (shipping_limit_date),
        customer_unique_id, review_score, delivery_duration_days, is_late,
        coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
        order_status, purchase_year, customer_zip_code_prefix
    FROM raw_items
    JOIN order_details USING (order_id)
    LEFT JOIN typed_products USING (product_id)
    LEFT JOIN typed_translation USING (product_category_name)
)
