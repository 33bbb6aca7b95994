-- The cleaned payments.
SELECT
    *,
    coalesce(payment_installments < 1, false) AS flag_zero_installments,
    min(payment_sequential) OVER (PARTITION BY order_id) > 1 AS flag_missing_first_payment
FROM raw_payments
