SELECT event_type, count(event_id) AS event_count, count(DISTINCT order_id) AS orders
FROM accepted_events
GROUP BY ALL
