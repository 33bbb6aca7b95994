WITH selected AS (
    SELECT * FROM sold_units WHERE order_status = 'delivered' AND purchase_year = 2023
)
SELECT
    'categories' AS panel, row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, category)::INTEGER AS position,
    category AS label, count(*) AS units, count(DISTINCT order_id) AS order_count,
    sum(price)::DECIMAL(18, 2) AS item_revenue
FROM selected
GROUP BY category
QUALIFY position <= 15
UNION ALL
SELECT
    'products' AS panel, row_number() OVER (ORDER BY count(*) DESC NULLS LAST, product_id)::INTEGER AS position,
    product_id AS label, count(*) AS units, count(DISTINCT order_id) AS order_count,
    sum(price)::DECIMAL(18, 2) AS item_revenue
FROM selected
GROUP BY product_id
QUALIFY position <= 100
