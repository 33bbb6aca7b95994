-- Retention per first-purchase month. Observed months without orders are 0; future months have no row.
WITH visits AS (
    SELECT DISTINCT
        customer_unique_id,
        year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS period
    FROM {order_metrics}
    WHERE order_purchase_timestamp IS NOT NULL
),
observed AS (
    SELECT cohort, period, count(*) AS persons
    FROM (SELECT period, min(period) OVER (PARTITION BY customer_unique_id) AS cohort FROM visits)
    GROUP BY ALL
),
-- Each observed cell also stands for the silent months up to the next one.
stretches AS (
    SELECT
        *,
        first(persons) OVER history AS cohort_size,
        coalesce(lead(period) OVER history - 1, max(period) OVER ()) AS last_silent
    FROM observed
    WINDOW history AS (PARTITION BY cohort ORDER BY period)
)
SELECT
    make_date(int(cohort div 12), cohort % 12 + 1, 1) AS cohort_month,
    cell - cohort AS month_offset,
    IF(cell = period, persons, 0) AS customers,
    cohort_size,
    customers / cohort_size AS retention_rate
FROM stretches
LATERAL VIEW explode(sequence(period, last_silent)) AS cell
