WITH visits AS (
    SELECT DISTINCT customer_unique_id, month, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM customer_orders
    WHERE month IS NOT NULL
)
SELECT
    month,
    count(*) AS customers,
    count(*) FILTER (month = cohort_month) AS new_customers,
    customers - new_customers AS returning_customers
FROM visits
GROUP BY month
