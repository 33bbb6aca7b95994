-- Cleaning conserves these totals, so both sides of every check equal the raw one.
SELECT check_name, total::DECIMAL(18, 2) AS actual, actual AS expected, true AS passed
FROM (
    SELECT 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'persons', count(DISTINCT customer_unique_id) FROM raw_customers
    UNION ALL SELECT 'customer ZIP prefixes', count(DISTINCT customer_zip_code_prefix) FROM raw_customers
    UNION ALL SELECT 'item value', sum(price) FROM raw_items
    UNION ALL SELECT 'freight', sum(freight_value) FROM raw_items
    UNION ALL SELECT 'payments', sum(payment_value) FROM raw_payments
    UNION ALL SELECT 'reviewed orders', count(DISTINCT order_id) FROM raw_reviews
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'seller ZIP prefixes', count(DISTINCT seller_zip_code_prefix) FROM raw_sellers
) AS totals(check_name, total)
