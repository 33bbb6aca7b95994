WITH offending AS (
    SELECT *, 'inconsistent_category' AS check_name, 'warning' AS severity
    FROM counted_spellings
    QUALIFY count(text) OVER (PARTITION BY table_name, column_name, folded) > 1
    UNION ALL
    SELECT *, 'invalid_category', 'error'
    FROM counted_spellings
    WHERE column_name = 'order_status' AND text NOT IN (
        'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable'
    )
)
SELECT
    table_name, check_name, column_name, sum(n)::BIGINT AS finding_count,
    (round_even(finding_count * 10000 / max(table_rows), 0) / 100)::DECIMAL(5, 2) AS percent,
    severity,
    count(DISTINCT CASE severity WHEN 'error' THEN text ELSE folded END) AS value_count,
    CASE WHEN severity = 'error' THEN list(text ORDER BY text)[:5] END AS examples
FROM offending
GROUP BY table_name, check_name, column_name, severity
