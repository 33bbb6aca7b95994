SELECT *
FROM (
    SELECT 'clean', 'orders', count(*) FROM typed_orders
    UNION ALL SELECT 'clean', 'customers', count(*) FROM typed_customers
    UNION ALL SELECT 'clean', 'items', count(*) FROM typed_items
    UNION ALL SELECT 'clean', 'payments', count(*) FROM typed_payments
    UNION ALL SELECT 'clean', 'reviews', count(*) FROM typed_reviews
    UNION ALL SELECT 'clean', 'products', count(*) FROM typed_products
    UNION ALL SELECT 'clean', 'sellers', count(*) FROM typed_sellers
    UNION ALL SELECT 'clean', 'geolocation', count(*) FROM typed_geolocation
    UNION ALL SELECT 'clean', 'translation', count(*) FROM typed_translation
    UNION ALL SELECT 'analytical', 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'analytical', 'customers', count(DISTINCT customer_unique_id) FROM raw_customers
    UNION ALL SELECT 'analytical', 'products', count(*) FROM raw_products
) AS published(layer, table_name, row_count)
WHERE NOT EXISTS (FROM broken_constraints)
    AND NOT EXISTS (FROM (FROM raw_gate_counts UNION ALL FROM clean_gate_counts)
        WHERE severity = 'error' AND finding_count > 0)
