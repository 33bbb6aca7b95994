-- NaN is null.
SELECT
    product_id,
    product_category_name,
    CASE WHEN NOT isnan(COLUMNS('^.*_(?:lenght|qty|g|cm)$')) THEN COLUMNS('^.*_(?:lenght|qty|g|cm)$') END AS "\0"
FROM raw_products
