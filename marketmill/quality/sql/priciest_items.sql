SELECT row_number() OVER (ORDER BY price DESC, order_id, order_item_id)::INTEGER AS position,
    * EXCLUDE (shipping_limit_date)
FROM raw_items
WHERE price IS NOT NULL
QUALIFY position <= 10
