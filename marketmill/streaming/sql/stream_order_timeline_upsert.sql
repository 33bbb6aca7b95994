SELECT
    order_id,
    count(order_status) > 0 AS in_snapshot,
    coalesce(max(occurred_at) FILTER (event_type = 'order_created'), max(order_purchase_timestamp)) AS created_at,
    coalesce(max(occurred_at) FILTER (event_type = 'order_approved'), max(order_approved_at)) AS approved_at,
    coalesce(max(occurred_at) FILTER (event_type = 'order_shipped'), max(order_delivered_carrier_date)) AS shipped_at,
    coalesce(max(occurred_at) FILTER (event_type = 'order_delivered'), max(order_delivered_customer_date))
        AS delivered_at,
    max(occurred_at) FILTER (event_type = 'review_submitted') AS reviewed_at,
    count(event_id) AS event_count
FROM typed_orders
FULL JOIN accepted_events USING (order_id)
GROUP BY ALL
