WITH lefts(left_table, right_table, key) AS (
    SELECT 'raw_orders', 'raw_customers', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'raw_reviews', order_id FROM raw_orders
    UNION ALL SELECT 'raw_items', 'raw_products', product_id FROM raw_items
    UNION ALL SELECT 'raw_items', unnest(['raw_orders', 'resent_orders', 'raw_payments']), order_id FROM raw_items
    UNION ALL SELECT 'raw_products', 'raw_translation', product_category_name FROM raw_products
    UNION ALL SELECT 'raw_customers', 'raw_geolocation', customer_zip_code_prefix::VARCHAR FROM raw_customers
),
rights(right_table, key) AS (
    SELECT 'raw_customers', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_reviews', order_id FROM raw_reviews
    UNION ALL SELECT 'raw_products', product_id FROM raw_products
    UNION ALL SELECT 'raw_orders', order_id FROM raw_orders
    UNION ALL SELECT 'resent_orders', order_id FROM resent_orders
    UNION ALL SELECT 'raw_payments', order_id FROM raw_payments
    UNION ALL SELECT 'raw_translation', product_category_name FROM raw_translation
    UNION ALL SELECT 'raw_geolocation', geolocation_zip_code_prefix::VARCHAR FROM raw_geolocation
),
matched AS (
    SELECT left_table, right_table, key, count(rights.key) AS partners
    FROM (SELECT *, row_number() OVER () AS row FROM lefts) LEFT JOIN rights USING (right_table, key)
    GROUP BY left_table, right_table, key, row
),
lookups AS (
    SELECT right_table, count(key) > count(DISTINCT key) AS repeats, count(*) = count(DISTINCT key) AS is_sound
    FROM rights
    GROUP BY right_table
)
SELECT
    left_table,
    right_table,
    if(count(key) > count(DISTINCT key), 'many', 'one') || '_to_' || if(repeats, 'many', 'one') AS relationship,
    count(*) AS left_rows,
    sum(greatest(partners, 1))::BIGINT AS joined_rows,
    max(partners) AS largest_fan_out,
    is_sound IS NOT FALSE AS accepted
FROM matched LEFT JOIN lookups USING (right_table)
GROUP BY left_table, right_table, repeats, is_sound
