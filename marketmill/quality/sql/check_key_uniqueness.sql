SELECT
    table_name, check_name, column_name, finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    severity
FROM (
    SELECT
        table_name, unnest(['null_key', 'unique_values']) AS check_name, column_name,
        unnest([count(*) FILTER (list_count(parts) < len(parts)), count(*) - count(DISTINCT parts)]) AS finding_count,
        count(*) AS row_count, 'error' AS severity
    FROM (
        SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name,
            [customer_id::VARCHAR] AS parts FROM raw_customers
        UNION ALL
        SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, [order_id::VARCHAR] AS parts FROM raw_orders
        UNION ALL
        SELECT 'raw_products' AS table_name, 'product_id' AS column_name,
            [product_id::VARCHAR] AS parts FROM raw_products
        UNION ALL
        SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, [seller_id::VARCHAR] AS parts FROM raw_sellers
        UNION ALL
        SELECT 'raw_items' AS table_name, 'order_id,order_item_id' AS column_name,
            [order_id::VARCHAR, order_item_id::VARCHAR] AS parts FROM raw_items
        UNION ALL
        SELECT 'raw_reviews' AS table_name, 'order_id' AS column_name, [order_id::VARCHAR] AS parts FROM raw_reviews
        UNION ALL
        SELECT 'raw_reviews' AS table_name, 'review_id' AS column_name, [review_id::VARCHAR] AS parts FROM raw_reviews
        UNION ALL
        SELECT 'raw_translation' AS table_name, 'product_category_name' AS column_name,
            [product_category_name::VARCHAR] AS parts FROM raw_translation
        UNION ALL
        SELECT 'resent_orders' AS table_name, 'order_id' AS column_name, [order_id::VARCHAR] AS parts FROM resent_orders
    )
    GROUP BY table_name, column_name
)
WHERE finding_count > 0
