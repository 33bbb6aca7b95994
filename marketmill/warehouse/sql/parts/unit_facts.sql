-- The fact table with one row per unit.
SELECT
    order_id, order_item_id, customer_key, product_key, seller_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS purchase_date_key,
    1 AS units, price, freight_value
FROM raw_items
JOIN customer_orders USING (order_id)
JOIN person_keys USING (customer_unique_id)
JOIN keyed_products USING (product_id)
JOIN keyed_sellers USING (seller_id)
