-- The orders that have a customer record, with their purchase month.
SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
FROM order_details
WHERE customer_unique_id IS NOT NULL
