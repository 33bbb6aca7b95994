SELECT
    order_id, customer_key, geography_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS purchase_date_key,
    strftime(order_approved_at, '%Y%m%d')::INTEGER AS approval_date_key,
    strftime(order_delivered_carrier_date, '%Y%m%d')::INTEGER AS carrier_date_key,
    strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER AS delivery_date_key,
    strftime(order_estimated_delivery_date, '%Y%m%d')::INTEGER AS estimated_date_key,
    order_status, item_count, payment_count, COLUMNS('^total_'), review_score, has_comment,
    COLUMNS('^delivery_'), is_late, COLUMNS('^flag_(carrier|deliver)')
FROM customer_orders
JOIN person_keys USING (customer_unique_id)
LEFT JOIN zip_keys ON zip_code_prefix = customer_zip_code_prefix
