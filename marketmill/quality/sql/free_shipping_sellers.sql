SELECT
    seller_id,
    count(*) FILTER (freight_value = 0) AS free_units,
    count(*) AS units,
    free_units / (SELECT count(*) FROM raw_items WHERE freight_value = 0) AS share_of_all_free,
    median(price::DOUBLE) FILTER (freight_value = 0) AS median_free_price,
    count(DISTINCT order_id) FILTER (
        freight_value = 0 AND order_id IN (SELECT order_id FROM raw_items WHERE freight_value > 0)
    ) AS mixed_orders
FROM raw_items
GROUP BY seller_id
HAVING free_units > 0
