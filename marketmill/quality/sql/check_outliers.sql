-- In hundredths, so that a value exactly on a fence compares as equal.
WITH measures AS (
    SELECT table_name, column_name, (try_cast(text AS DECIMAL(30, 6)) * 100)::DOUBLE AS value
    FROM raw_cells
    WHERE column_name IN ('price', 'freight_value', 'payment_value', 'product_weight_g')
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS low, quantile_cont(value, 0.75) AS high,
        1.5 * (high - low) AS reach
    FROM measures
    GROUP BY column_name
)
SELECT
    table_name, 'outliers' AS check_name, column_name, finding_count::BIGINT AS finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    'warning' AS severity, q1, q3, lower_fence, upper_fence
FROM (
    SELECT
        table_name, column_name, count(*) FILTER (value < low - reach OR value > high + reach), count(*),
        low / 100 AS q1, high / 100 AS q3, (low - reach) / 100 AS lower_fence, (high + reach) / 100 AS upper_fence
    FROM measures
    JOIN fences USING (column_name)
    GROUP BY ALL
) AS counts(table_name, column_name, finding_count, row_count)
WHERE finding_count > 0
