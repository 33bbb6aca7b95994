WITH visits AS (
    SELECT DISTINCT customer_unique_id, month, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM customer_orders
    WHERE month IS NOT NULL AND order_status = 'delivered'
),
grid AS (
    SELECT
        cohort_month,
        count(DISTINCT customer_unique_id) AS cohort_size,
        unnest((SELECT range(date_diff('month', min(month), max(month)) + 1) FROM visits))::INTEGER AS month_offset
    FROM visits
    GROUP BY cohort_month
),
cells AS (
    SELECT
        *,
        cohort_month + to_months(month_offset) <= (SELECT max(month) FROM visits) AS observed,
        (
            SELECT count(*)
            FROM visits
            WHERE visits.cohort_month = grid.cohort_month AND month = grid.cohort_month + to_months(month_offset)
        ) AS customers
    FROM grid
)
SELECT cohort_month, cohort_size,
    list(CASE WHEN observed THEN customers / cohort_size END ORDER BY month_offset) AS retention
FROM cells
GROUP BY ALL
