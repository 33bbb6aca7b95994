SELECT
    check_name, built::DECIMAL(18, 2) AS actual, source::DECIMAL(18, 2) AS expected,
    built IS NOT DISTINCT FROM source AS passed
FROM (
    SELECT 'orders', count(*), (SELECT count(*) FROM raw_orders) FROM customer_orders
    UNION ALL SELECT 'items', count(*), (SELECT count(*) FROM raw_items) FROM unit_facts
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM raw_products) FROM keyed_products
    UNION ALL SELECT 'sellers', count(*), (SELECT count(*) FROM raw_sellers) FROM keyed_sellers
    UNION ALL SELECT 'customers', count(*), (SELECT count(DISTINCT customer_unique_id) FROM raw_customers)
        FROM person_keys
    UNION ALL SELECT 'item_value', sum(price), (SELECT sum(price) FROM raw_items) FROM unit_facts
    UNION ALL SELECT 'freight', sum(freight_value), (SELECT sum(freight_value) FROM raw_items) FROM unit_facts
    UNION ALL SELECT 'payments', sum(total_payment), (SELECT sum(payment_value) FROM raw_payments) FROM customer_orders
    UNION ALL SELECT 'order_item_value', sum(total_item_value), (SELECT sum(price) FROM raw_items) FROM customer_orders
) AS totals(check_name, built, source)
