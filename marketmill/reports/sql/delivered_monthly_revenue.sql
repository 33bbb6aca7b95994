SELECT
    (purchase_month || '-01')::DATE AS month,
    count(*) AS order_count,
    sum(total_item_value)::DECIMAL(18, 2) AS item_revenue,
    sum(total_payment)::DECIMAL(18, 2) AS payments,
    (sum(item_revenue) OVER (ORDER BY purchase_month))::DECIMAL(18, 2) AS running_item_revenue
FROM order_details
WHERE order_status = 'delivered' AND purchase_month IS NOT NULL
GROUP BY purchase_month
