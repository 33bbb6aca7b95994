SELECT *
FROM (
    SELECT 'geolocation', count(*) FROM typed_geolocation
    UNION ALL SELECT 'category_translation', count(*) FROM typed_translation
    UNION ALL SELECT 'customers', count(*) FROM typed_customers
    UNION ALL SELECT 'products', count(*) FROM typed_products
    UNION ALL SELECT 'sellers', count(*) FROM typed_sellers
    UNION ALL SELECT 'orders', count(*) FROM typed_orders
    UNION ALL SELECT 'order_items', count(*) FROM typed_items
    UNION ALL SELECT 'order_payments', count(*) FROM typed_payments
    UNION ALL SELECT 'order_reviews', count(*) FROM typed_reviews
) AS loaded(table_name, row_count)
WHERE NOT EXISTS (FROM broken_constraints)
