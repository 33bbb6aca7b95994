SELECT
    table_name, 'referential_integrity' AS check_name, column_name, finding_count::BIGINT AS finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    'error' AS severity, parent_table
FROM (
    SELECT 'raw_orders', 'customer_id',
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customers)),
        count(*), 'raw_customers' AS parent_table
    FROM raw_orders
    UNION ALL
    SELECT 'raw_items', 'order_id',
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)),
        count(*), 'raw_orders' AS parent_table
    FROM raw_items
    UNION ALL
    SELECT 'raw_items', 'product_id',
        count(*) FILTER (product_id NOT IN (SELECT product_id FROM raw_products)),
        count(*), 'raw_products' AS parent_table
    FROM raw_items
    UNION ALL
    SELECT 'raw_items', 'seller_id',
        count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM raw_sellers)),
        count(*), 'raw_sellers' AS parent_table
    FROM raw_items
    UNION ALL
    SELECT 'raw_payments', 'order_id',
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)),
        count(*), 'raw_orders' AS parent_table
    FROM raw_payments
    UNION ALL
    SELECT 'raw_reviews', 'order_id',
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)),
        count(*), 'raw_orders' AS parent_table
    FROM raw_reviews
    UNION ALL
    SELECT 'raw_orders', 'order_id',
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_items)),
        count(*), 'raw_items' AS parent_table
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_id',
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_payments)),
        count(*), 'raw_payments' AS parent_table
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_id',
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_reviews)),
        count(*), 'raw_reviews' AS parent_table
    FROM raw_orders
    UNION ALL
    SELECT 'resent_orders', 'customer_id',
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customers)),
        count(*), 'raw_customers' AS parent_table
    FROM resent_orders
    UNION ALL
    SELECT 'raw_products', 'product_category_name',
        count(*) FILTER (product_category_name NOT IN (SELECT product_category_name FROM raw_translation)),
        count(*), 'raw_translation' AS parent_table
    FROM raw_products
    UNION ALL
    SELECT 'raw_customers', 'customer_zip_code_prefix',
        count(*) FILTER (customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)),
        count(*), 'raw_geolocation' AS parent_table
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix',
        count(*) FILTER (seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)),
        count(*), 'raw_geolocation' AS parent_table
    FROM raw_sellers
) AS counts(table_name, column_name, finding_count, row_count)
WHERE finding_count > 0
