SELECT
    order_status,
    count(*) AS order_count,
    count(*) FILTER (is_late) AS late_orders,
    count(is_late) AS known_outcomes,
    late_orders / nullif(known_outcomes, 0) AS late_rate,
    sum(total_payment)::DECIMAL(18, 2) AS payments,
    sum(total_freight)::DOUBLE / nullif(sum(total_item_value), 0) AS freight_to_item_value
FROM order_details
GROUP BY order_status
