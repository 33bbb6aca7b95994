-- One row per order, with all its features.
SELECT
    typed_orders.*,
    typed_customers.* EXCLUDE (customer_id),
    total_item_value,
    total_freight,
    coalesce(basket.units, 0) AS item_count,
    average_item_price,
    coalesce(basket.products, 0) AS product_count,
    coalesce(basket.sellers, 0) AS seller_count,
    coalesce(basket.categories, 0) AS category_count,
    coalesce(basket.units - basket.prices, 0) AS missing_item_price_count,
    coalesce(basket.units - basket.freights, 0) AS missing_freight_count,
    total_payment,
    coalesce(paid.payments, 0) AS payment_count,
    coalesce(paid.payments - paid.amounts, 0) AS missing_payment_value_count,
    flag_zero_installments,
    flag_missing_first_payment,
    review_score,
    has_comment,
    basket.units IS NOT NULL AS has_items,
    paid.payments IS NOT NULL AS has_payments,
    review_id IS NOT NULL AS has_review,
    epoch(order_approved_at - order_purchase_timestamp) / 86400 AS approval_delay_days,
    epoch(order_delivered_carrier_date - order_approved_at) / 86400 AS shipping_delay_days,
    epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_duration_days,
    epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400 AS carrier_delivery_days,
    date_diff('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER AS delivery_delay_days,
    delivery_delay_days > 0 AS is_late,
    year(order_purchase_timestamp)::INTEGER AS purchase_year,
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_day_of_week,
    hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
    (total_payment - total_item_value - total_freight)::DECIMAL(18, 2) AS payment_item_difference
FROM typed_orders
LEFT JOIN typed_customers USING (customer_id)
LEFT JOIN typed_reviews USING (order_id)
LEFT JOIN (
    SELECT
        order_id,
        sum(price)::DECIMAL(18, 2) AS total_item_value,
        sum(freight_value)::DECIMAL(18, 2) AS total_freight,
        avg(price) AS average_item_price,
        count(*) AS units, count(price) AS prices, count(freight_value) AS freights,
        count(DISTINCT product_id) AS products,
        count(DISTINCT seller_id) AS sellers,
        count(DISTINCT coalesce(product_category_name, 'unknown')) AS categories
    FROM raw_items
    LEFT JOIN raw_products USING (product_id)
    GROUP BY order_id
) AS basket USING (order_id)
LEFT JOIN (
    SELECT
        order_id,
        sum(payment_value)::DECIMAL(18, 2) AS total_payment,
        count(*) AS payments, count(payment_value) AS amounts,
        bool_or(COLUMNS('^flag_.*$')) AS "\0"
    FROM typed_payments
    GROUP BY order_id
) AS paid USING (order_id)
