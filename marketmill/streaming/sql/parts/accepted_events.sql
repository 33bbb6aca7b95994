-- Each valid event once, with the arrival of its earliest copy.
SELECT event_id, 1 AS schema_version, event_type, order_id, customer_id, occurred_at, min(broker_time) AS first_arrival
FROM judged_messages
WHERE reason IS NULL
GROUP BY ALL
