SELECT
    column_name, order_status, grouping(order_status) = 1 AS is_total,
    count(moment) AS present_count, count(*) - count(moment) AS missing_count, count(*) AS order_count
FROM typed_orders
UNPIVOT INCLUDE NULLS (
    moment FOR column_name IN (order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)
)
GROUP BY column_name, ROLLUP (order_status)
