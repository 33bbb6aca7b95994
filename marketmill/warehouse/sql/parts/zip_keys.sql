-- The key of every known ZIP prefix.
SELECT zip_code_prefix, row_number() OVER (ORDER BY zip_code_prefix) AS geography_key
FROM (
    SELECT geolocation_zip_code_prefix FROM kept_points
    UNION SELECT customer_zip_code_prefix FROM typed_customers
    UNION SELECT seller_zip_code_prefix FROM typed_sellers
) AS prefixes(zip_code_prefix)
WHERE zip_code_prefix IS NOT NULL
