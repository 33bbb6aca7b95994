SELECT
    occurred_at::DATE AS event_day,
    event_type,
    count(*) AS event_count,
    count(*) FILTER (first_arrival > occurred_at + INTERVAL 24 HOURS) AS late_arrivals
FROM accepted_events
GROUP BY ALL
