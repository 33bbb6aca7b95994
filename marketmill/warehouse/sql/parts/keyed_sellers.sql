-- The seller dimension.
SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS seller_key,
    seller_city AS city, seller_state AS state, geography_key
FROM typed_sellers
LEFT JOIN zip_keys ON zip_code_prefix = seller_zip_code_prefix
