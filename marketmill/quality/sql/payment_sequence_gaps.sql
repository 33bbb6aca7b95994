SELECT
    order_id,
    min(payment_sequential) AS first_sequential,
    max(payment_sequential) AS last_sequential,
    count(*) AS payment_count,
    first_sequential > 1 AS missing_first,
    last_sequential - first_sequential + 1 > payment_count AS has_inner_gap
FROM raw_payments
GROUP BY order_id
HAVING first_sequential != 1 OR last_sequential != payment_count
