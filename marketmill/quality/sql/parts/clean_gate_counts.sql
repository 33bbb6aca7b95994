-- Every rule of the gate after cleaning, zero counts included.
SELECT
    table_name, unnest(['null_key', 'unique_values']) AS check_name, column_name,
    unnest([count(*) FILTER (list_count(parts) < len(parts)), count(*) - count(DISTINCT parts)]) AS finding_count,
    count(*) AS row_count, 'error' AS severity
FROM (
    SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, [order_id::VARCHAR] AS parts FROM typed_orders
    UNION ALL
    SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name,
        [customer_id::VARCHAR] AS parts FROM typed_customers
    UNION ALL
    SELECT 'raw_items' AS table_name, 'order_id,order_item_id' AS column_name,
        [order_id::VARCHAR, order_item_id::VARCHAR] AS parts FROM typed_items
    UNION ALL
    SELECT 'raw_payments' AS table_name, 'order_id,payment_sequential' AS column_name,
        [order_id::VARCHAR, payment_sequential::VARCHAR] AS parts FROM typed_payments
    UNION ALL
    SELECT 'raw_products' AS table_name, 'product_id' AS column_name, [product_id::VARCHAR] AS parts FROM typed_products
    UNION ALL
    SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, [seller_id::VARCHAR] AS parts FROM typed_sellers
    UNION ALL
    SELECT 'raw_translation' AS table_name, 'product_category_name' AS column_name,
        [product_category_name::VARCHAR] AS parts FROM typed_translation
    UNION ALL
    SELECT 'raw_reviews' AS table_name, 'order_id' AS column_name, [order_id::VARCHAR] AS parts FROM typed_reviews
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name,
        [geolocation_zip_code_prefix::VARCHAR] AS parts FROM typed_geolocation
)
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'missing_values', column_name, count(*) - count(text), count(*), 'warning'
FROM typed_cells GROUP BY ALL
UNION ALL
SELECT 'raw_orders', 'referential_integrity', 'customer_id',
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM typed_customers)), count(*), 'error'
FROM typed_orders
UNION ALL
SELECT 'raw_orders', 'null_foreign_key', 'customer_id',
    count(*) FILTER (customer_id IS NULL), count(*), 'error'
FROM typed_orders
UNION ALL
SELECT 'raw_items', 'referential_integrity', 'order_id',
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM typed_orders)), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_items', 'null_foreign_key', 'order_id',
    count(*) FILTER (order_id IS NULL), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_items', 'referential_integrity', 'product_id',
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM typed_products)), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_items', 'null_foreign_key', 'product_id',
    count(*) FILTER (product_id IS NULL), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_items', 'referential_integrity', 'seller_id',
    count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM typed_sellers)), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_items', 'null_foreign_key', 'seller_id',
    count(*) FILTER (seller_id IS NULL), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_payments', 'referential_integrity', 'order_id',
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM typed_orders)), count(*), 'error'
FROM typed_payments
UNION ALL
SELECT 'raw_payments', 'null_foreign_key', 'order_id',
    count(*) FILTER (order_id IS NULL), count(*), 'error'
FROM typed_payments
UNION ALL
SELECT 'raw_reviews', 'referential_integrity', 'order_id',
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM typed_orders)), count(*), 'error'
FROM typed_reviews
UNION ALL
SELECT 'raw_reviews', 'null_foreign_key', 'order_id',
    count(*) FILTER (order_id IS NULL), count(*), 'error'
FROM typed_reviews
UNION ALL
SELECT 'raw_items', 'invalid_range', 'price',
    count(*) FILTER (price < 0), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_items', 'invalid_range', 'freight_value',
    count(*) FILTER (freight_value < 0), count(*), 'error'
FROM typed_items
UNION ALL
SELECT 'raw_payments', 'invalid_range', 'payment_value',
    count(*) FILTER (payment_value < 0), count(*), 'error'
FROM typed_payments
UNION ALL
SELECT 'raw_reviews', 'invalid_range', 'review_score',
    count(*) FILTER (review_score NOT BETWEEN 1 AND 5), count(*), 'error'
FROM typed_reviews
UNION ALL
SELECT 'raw_orders', 'date_order', 'order_approved_at, order_delivered_carrier_date',
    count(*) FILTER (flag_carrier_before_approval), count(*), 'warning'
FROM typed_orders
UNION ALL
SELECT 'raw_orders', 'date_order', 'order_delivered_carrier_date, order_delivered_customer_date',
    count(*) FILTER (flag_delivery_before_carrier), count(*), 'warning'
FROM typed_orders
UNION ALL
SELECT 'raw_customers', 'zip_format', 'customer_zip_code_prefix',
    count(*) FILTER ((customer_zip_code_prefix SIMILAR TO '\d{5}') IS NOT TRUE), count(*), 'error'
FROM typed_customers
UNION ALL
SELECT 'raw_sellers', 'zip_format', 'seller_zip_code_prefix',
    count(*) FILTER ((seller_zip_code_prefix SIMILAR TO '\d{5}') IS NOT TRUE), count(*), 'error'
FROM typed_sellers
UNION ALL
SELECT 'raw_geolocation', 'zip_format', 'geolocation_zip_code_prefix',
    count(*) FILTER ((geolocation_zip_code_prefix SIMILAR TO '\d{5}') IS NOT TRUE), count(*), 'error'
FROM typed_geolocation
