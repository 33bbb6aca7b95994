SELECT
    row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id)::INTEGER AS position,
    order_id,
    total_payment,
    CASE is_late WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END AS outcome
FROM order_details
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
QUALIFY position <= 100
