WITH population AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort, max(month) OVER () AS last_month
    FROM customer_orders
    WHERE order_status = 'delivered' AND month IS NOT NULL
),
units AS (
    SELECT * FROM sold_units SEMI JOIN population USING (order_id)
)
SELECT report_name, size::BIGINT AS row_count, revenue::DECIMAL(18, 2) AS item_revenue
FROM (
    SELECT 'overview', 1, sum(price) FROM units
    UNION ALL SELECT 'category_sales', count(DISTINCT category), sum(price) FROM units
    UNION ALL SELECT 'product_sales', count(DISTINCT product_id), sum(price) FROM units
    UNION ALL SELECT 'seller_performance', count(DISTINCT seller_id), sum(price) FROM units
    UNION ALL SELECT 'monthly_sales', count(DISTINCT month), sum(total_item_value) FROM population
    UNION ALL SELECT 'geography', count(DISTINCT [customer_state]), sum(total_item_value) FROM population
    UNION ALL SELECT 'customer_activity', count(DISTINCT month), NULL FROM population
    UNION ALL SELECT 'customer_rfm', count(DISTINCT customer_unique_id), NULL FROM population
    UNION ALL SELECT 'review_delivery', count(DISTINCT [is_late]), NULL FROM population
    UNION ALL SELECT 'customer_cohorts', coalesce(sum(DISTINCT date_diff('month', cohort, last_month) + 1), 0), NULL
    FROM population
) AS reports(report_name, size, revenue)
