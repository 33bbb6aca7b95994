-- The person dimension.
SELECT customer_unique_id, row_number() OVER (ORDER BY customer_unique_id) AS customer_key
FROM raw_customers
GROUP BY customer_unique_id
