SELECT
    purchase_date_key // 10000 AS year,
    purchase_date_key // 100 % 100 AS month,
    category_english,
    count(*) AS units,
    sum(price)::DECIMAL(18, 2) AS item_revenue
FROM unit_facts
JOIN keyed_products USING (product_key)
WHERE purchase_date_key IS NOT NULL
GROUP BY ALL
