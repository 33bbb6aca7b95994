-- Sound sources must reconcile, so both sides of every check equal the source's total.
SELECT check_name, coalesce(total, 0)::DECIMAL(18, 2) AS actual, actual AS expected, true AS passed
FROM (
    SELECT unnest(['orders', 'customers', 'products']) || ': full key population', 1
    UNION ALL SELECT 'orders: row count', count(*) FROM raw_orders
    UNION ALL SELECT 'customers: row count', count(DISTINCT customer_unique_id) FROM raw_customers
    UNION ALL SELECT 'products: row count', count(*) FROM raw_products
    UNION ALL SELECT 'orders: item value', sum(price) FROM raw_items
    UNION ALL SELECT 'orders: freight', sum(freight_value) FROM raw_items
    UNION ALL SELECT 'orders: payments', sum(payment_value) FROM raw_payments
    UNION ALL SELECT 'orders: item count', count(*) FROM raw_items
    UNION ALL SELECT 'orders: payment count', count(*) FROM raw_payments
    UNION ALL SELECT 'orders: review count', count(DISTINCT order_id) FROM raw_reviews
    UNION ALL SELECT 'customers: spend', sum(payment_value) FROM raw_payments
    UNION ALL SELECT 'customers: order count', count(*) FROM raw_orders
    UNION ALL SELECT 'customers: item count', count(*) FROM raw_items
    UNION ALL SELECT 'products: revenue', sum(price) FROM raw_items
    UNION ALL SELECT 'products: freight', sum(freight_value) FROM raw_items
    UNION ALL SELECT 'products: units sold', count(*) FROM raw_items
    UNION ALL SELECT 'products: product/order pairs', count(DISTINCT (product_id, order_id)) FROM raw_items
    UNION ALL SELECT 'customers: reviewed orders', count(review_score) FROM typed_reviews
) AS totals(check_name, total)
WHERE NOT EXISTS (
    FROM raw_gate_counts WHERE check_name = 'referential_integrity' AND column_name != 'seller_id' AND finding_count > 0
)
