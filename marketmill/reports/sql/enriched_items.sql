SELECT
    order_id, order_item_id, product_id, seller_id, price, freight_value,
    customer_unique_id, review_score, delivery_duration_days, is_late, category
FROM sold_units
WHERE order_status IN ('delivered', 'shipped') AND purchase_year = 2023
