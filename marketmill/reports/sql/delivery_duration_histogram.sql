WITH durations AS (
    SELECT date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds
    FROM typed_orders
    WHERE order_status = 'delivered' AND seconds IS NOT NULL
),
bins AS (
    SELECT
        min(seconds) AS low,
        max(seconds) - min(seconds) AS span,
        unnest(generate_series(1, CASE count(DISTINCT seconds) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 60 END)) AS bin
    FROM durations
)
SELECT
    bin::INTEGER AS bin_number,
    (low + (bin - 1) * span / 60) / 86400 AS lower_days,
    (low + bin * span / 60) / 86400 AS upper_days,
    (
        SELECT count(*)
        FROM durations
        WHERE (seconds - low) * 60 >= (bin - 1) * span AND ((seconds - low) * 60 < bin * span OR bin = 60 OR span = 0)
    ) AS order_count
FROM bins
