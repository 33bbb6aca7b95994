-- Per raw table, its copied rows beyond the first of each.
SELECT 'raw_orders' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_orders AS whole
UNION ALL
SELECT 'raw_customers' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_customers AS whole
UNION ALL
SELECT 'raw_items' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_items AS whole
UNION ALL
SELECT 'raw_payments' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_payments AS whole
UNION ALL
SELECT 'raw_reviews' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_reviews AS whole
UNION ALL
SELECT 'raw_products' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM known_products AS whole
UNION ALL
SELECT 'raw_sellers' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_sellers AS whole
UNION ALL
SELECT 'raw_geolocation' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM known_points AS whole
UNION ALL
SELECT 'raw_translation' AS table_name, count(*) - count(DISTINCT whole) AS copies, count(*) AS row_count
FROM raw_translation AS whole
