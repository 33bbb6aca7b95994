SELECT
    anomaly,
    CASE WHEN gap <= 1 THEN 'under 1 day' WHEN gap <= 7 THEN '1-7 days' WHEN gap <= 30 THEN '7-30 days'
        ELSE 'over 30 days' END
        AS bucket,
    order_status,
    count(*) AS order_count,
    avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days,
    max(gap) AS max_gap_days
FROM (
    SELECT 'carrier_before_approval' AS anomaly, order_status, -shipping_delay_days AS gap FROM order_details
    UNION ALL
    SELECT 'delivery_before_carrier', order_status, -carrier_delivery_days FROM order_details
)
WHERE gap > 0
GROUP BY ALL
