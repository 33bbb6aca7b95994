-- Sales per category. An order's score counts once in each of its categories.
WITH baskets AS (
    SELECT
        order_id,
        coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
        count(*) AS units,
        sum(price) AS goods,
        sum(freight_value) AS shipping
    FROM {order_items}
    LEFT JOIN {products} USING (product_id)
    LEFT JOIN {category_translation} USING (product_category_name)
    GROUP BY ALL
)
SELECT
    category,
    sum(units) AS units,
    count(*) AS order_count,
    CAST(sum(goods) AS decimal(18, 2)) AS item_revenue,
    CAST(sum(shipping) AS decimal(18, 2)) AS freight,
    mean(review_score) AS average_review_score,
    count(review_score) AS reviewed_orders,
    dense_rank() OVER (ORDER BY sum(goods) DESC NULLS LAST) AS revenue_rank
FROM baskets
JOIN {order_metrics} USING (order_id)
GROUP BY category
