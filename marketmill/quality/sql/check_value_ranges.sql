SELECT
    table_name, 'invalid_range' AS check_name, column_name, finding_count::BIGINT AS finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    'error' AS severity
FROM (
    SELECT 'raw_payments', 'payment_installments',
        count(*) FILTER (payment_installments < 1), count(*) FROM raw_payments
    UNION ALL
    SELECT 'raw_payments', 'payment_value',
        count(*) FILTER (payment_value < 0.01), count(*) FROM raw_payments
    UNION ALL
    SELECT 'raw_items', 'price',
        count(*) FILTER (price < 0.01), count(*) FROM raw_items
    UNION ALL
    SELECT 'raw_items', 'freight_value',
        count(*) FILTER (freight_value < 0.01), count(*) FROM raw_items
    UNION ALL
    SELECT 'raw_products', 'product_weight_g',
        count(*) FILTER (product_weight_g < 1), count(*) FROM raw_products
    UNION ALL
    SELECT 'raw_reviews', 'review_score',
        count(*) FILTER (review_score NOT BETWEEN 1 AND 5), count(*) FROM raw_reviews
    UNION ALL
    SELECT 'raw_geolocation', 'geolocation_lat',
        count(*) FILTER (geolocation_lat NOT BETWEEN -33.8 AND 5.3), count(*) FROM known_points
    UNION ALL
    SELECT 'raw_geolocation', 'geolocation_lng',
        count(*) FILTER (geolocation_lng NOT BETWEEN -73.9 AND -34.8), count(*) FROM known_points
) AS counts(table_name, column_name, finding_count, row_count)
WHERE finding_count > 0
