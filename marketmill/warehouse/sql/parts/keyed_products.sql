-- The product dimension.
SELECT
    product_id, row_number() OVER (ORDER BY product_id) AS product_key,
    product_category_name AS category, product_category_name_english AS category_english,
    product_weight_g, COLUMNS('_cm$'), product_photos_qty, flag_zero_weight
FROM typed_products
LEFT JOIN typed_translation USING (product_category_name)
