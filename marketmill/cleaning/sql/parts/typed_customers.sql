-- The cleaned customer records.
SELECT * REPLACE (printf('%05d', customer_zip_code_prefix) AS customer_zip_code_prefix) FROM raw_customers
