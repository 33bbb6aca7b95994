SELECT
    order_id, customer_id, COLUMNS('^order_(status|.*_timestamp|.*_at|.*_date)$'), COLUMNS('^flag_(carrier|deliver)'),
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    total_item_value, total_freight, item_count, total_payment, payment_count, review_score, has_comment,
    delivery_duration_days, delivery_delay_days, is_late
FROM customer_orders
