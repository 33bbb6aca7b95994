-- Sales and service per seller. An order's delivery and score count once for each of its sellers.
WITH shipments AS (
    SELECT order_id, seller_id, count(*) AS units, sum(price) AS goods, sum(freight_value) AS shipping
    FROM {order_items}
    GROUP BY ALL
),
performance AS (
    SELECT
        seller_id,
        sum(units) AS units,
        CAST(sum(goods) AS decimal(18, 2)) AS item_revenue,
        CAST(sum(shipping) AS decimal(18, 2)) AS freight,
        count(*) AS order_count,
        mean(delivery_duration_days) AS average_delivery_days,
        try_divide(count_if(is_late), count(is_late)) AS late_delivery_rate,
        count(is_late) AS known_delivery_outcomes,
        mean(review_score) AS average_review_score
    FROM shipments
    JOIN {order_metrics} USING (order_id)
    GROUP BY seller_id
)
SELECT performance.*, seller_city, seller_state
FROM performance
LEFT JOIN {sellers} USING (seller_id)
