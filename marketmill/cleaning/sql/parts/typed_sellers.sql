-- The cleaned sellers.
SELECT seller_id, printf('%05d', seller_zip_code_prefix) AS seller_zip_code_prefix, folded AS seller_city, seller_state
FROM raw_sellers
LEFT JOIN folded_texts ON spelling = seller_city
