SELECT
    table_name, 'date_order' AS check_name, column_name, finding_count::BIGINT AS finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    'error' AS severity
FROM (
    SELECT 'raw_orders', 'order_purchase_timestamp, order_approved_at',
        count(*) FILTER (order_approved_at < order_purchase_timestamp), count(*) FROM typed_orders
    UNION ALL
    SELECT 'raw_orders', 'order_approved_at, order_delivered_carrier_date',
        count(*) FILTER (order_delivered_carrier_date < order_approved_at), count(*) FROM typed_orders
    UNION ALL
    SELECT 'raw_orders', 'order_delivered_carrier_date, order_delivered_customer_date',
        count(*) FILTER (order_delivered_customer_date < order_delivered_carrier_date), count(*) FROM typed_orders
    UNION ALL
    SELECT 'raw_orders', 'order_purchase_timestamp, order_delivered_customer_date',
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp), count(*) FROM typed_orders
    UNION ALL
    SELECT 'resent_orders', 'order_purchase_timestamp, order_approved_at',
        count(*) FILTER (order_approved_at < order_purchase_timestamp), count(*) FROM typed_resent
    UNION ALL
    SELECT 'resent_orders', 'order_approved_at, order_delivered_carrier_date',
        count(*) FILTER (order_delivered_carrier_date < order_approved_at), count(*) FROM typed_resent
    UNION ALL
    SELECT 'resent_orders', 'order_delivered_carrier_date, order_delivered_customer_date',
        count(*) FILTER (order_delivered_customer_date < order_delivered_carrier_date), count(*) FROM typed_resent
    UNION ALL
    SELECT 'resent_orders', 'order_purchase_timestamp, order_delivered_customer_date',
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp), count(*) FROM typed_resent
    UNION ALL
    SELECT 'raw_reviews', 'review_creation_date, review_answer_timestamp',
        count(*) FILTER (review_answer_timestamp < review_creation_date), count(*) FROM every_review
) AS counts(table_name, column_name, finding_count, row_count)
WHERE finding_count > 0
