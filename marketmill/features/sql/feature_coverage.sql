SELECT *
FROM (
    SELECT 'orders_without_items', count(*) FILTER (NOT has_items), count(*) FROM order_details
    UNION ALL
    SELECT 'orders_without_payments', count(*) FILTER (NOT has_payments), count(*) FROM order_details
    UNION ALL
    SELECT 'orders_without_reviews', count(*) FILTER (NOT has_review), count(*) FROM order_details
    UNION ALL
    SELECT 'customers_without_orders', count(*) FILTER (order_count = 0), count(*) FROM person_details
    UNION ALL
    SELECT 'products_without_sales', count(*) FILTER (units_sold = 0), count(*) FROM product_details
    UNION ALL
    SELECT 'products_without_translation', count(*) FILTER (flag_missing_category_translation), count(*)
        FROM product_details
) AS coverage(measure, missing_count, total_count)
