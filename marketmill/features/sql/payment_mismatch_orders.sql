SELECT order_id, order_status, total_item_value, total_freight, total_payment, payment_item_difference
FROM order_details
WHERE abs(payment_item_difference) > 0.01
