-- The cleaned products.
SELECT
    product_id,
    coalesce(product_category_name, 'unknown') AS product_category_name,
    product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length,
    product_photos_qty,
    nullif(product_weight_g, 0) AS product_weight_g,
    COLUMNS('_cm$'),
    coalesce(known_products.product_weight_g = 0, false) AS flag_zero_weight
FROM known_products
