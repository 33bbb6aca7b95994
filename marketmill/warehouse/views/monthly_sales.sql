-- Sales per purchase month, with growth against the last month that had orders.
WITH person_months AS (
    SELECT
        make_date(year(order_purchase_timestamp), month(order_purchase_timestamp), 1) AS month,
        count(*) AS orders,
        count(total_payment) AS paid_orders,
        count(review_score) AS scored_orders,
        sum(review_score) AS stars,
        sum(total_item_value) AS goods,
        sum(total_freight) AS shipping,
        sum(total_payment) AS paid
    FROM {order_metrics}
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY month, customer_unique_id
),
months AS (
    SELECT
        month,
        sum(orders) AS order_count,
        count(*) AS customer_count,
        try_divide(double(sum(paid)), sum(paid_orders)) AS average_order_value,
        sum(scored_orders) AS reviewed_orders,
        try_divide(sum(stars), sum(scored_orders)) AS average_review_score,
        CAST(sum(goods) AS decimal(18, 2)) AS item_revenue,
        CAST(sum(shipping) AS decimal(18, 2)) AS freight,
        CAST(sum(paid) AS decimal(18, 2)) AS payments
    FROM person_months
    GROUP BY month
)
SELECT
    *,
    order_count / lag(order_count) OVER calendar - 1 AS order_growth_rate,
    CAST(sum(item_revenue) OVER calendar AS decimal(18, 2)) AS running_item_revenue
FROM months
WINDOW calendar AS (ORDER BY month)
