SELECT
    raw_payments.*,
    (payment_installments < 1) IS TRUE AS no_installments,
    (payment_value <= 0) IS TRUE AS no_value,
    (payment_type = 'not_defined') IS TRUE AS placeholder_type,
    order_status
FROM raw_payments
LEFT JOIN raw_orders USING (order_id)
WHERE no_installments OR no_value OR placeholder_type
