-- DuckDB has no NFKD. Stripping accents, with the few compatibility characters of place names, stands in for it.
SELECT
    spelling,
    regexp_replace(
        strip_accents(translate(lower(regexp_replace(spelling, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
            chr(160) || '´ªº', '  ao')),
        '[^\x00-\x7f]', '', 'g'
    ) AS folded
FROM (
    SELECT unnest([seller_city, seller_state]) FROM raw_sellers
    UNION SELECT unnest([customer_city, customer_state]) FROM raw_customers
    UNION SELECT unnest([geolocation_city, geolocation_state]) FROM raw_geolocation
    UNION SELECT order_status FROM raw_orders
    UNION SELECT order_status FROM resent_orders
    UNION SELECT payment_type FROM raw_payments
    UNION SELECT product_category_name FROM raw_products
) AS texts(spelling)
