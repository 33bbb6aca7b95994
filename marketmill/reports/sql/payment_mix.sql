SELECT
    payment_type,
    payment_installments,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    sum(payment_value)::DECIMAL(18, 2) AS total_value,
    total_value::DOUBLE / (SELECT nullif(sum(payment_value), 0) FROM raw_payments) AS value_share,
    avg(order_value) FILTER (first_of_order) AS average_order_value
FROM (
    SELECT
        *,
        sum(payment_value) OVER (PARTITION BY order_id) AS order_value,
        row_number() OVER (PARTITION BY order_id, payment_type, payment_installments) = 1 AS first_of_order
    FROM raw_payments
)
GROUP BY payment_type, payment_installments
