WITH sides AS (
    SELECT
        side,
        table_name,
        count(*) // count(DISTINCT column_name) AS row_count,
        list_sort(list(DISTINCT column_name)) AS names,
        sum(CASE WHEN column_name IN ('price', 'payment_value') THEN text::DECIMAL(18, 2) END)::DECIMAL(18, 2) AS amount
    FROM (SELECT 'raw' AS side, * FROM raw_cells UNION ALL SELECT 'clean', * FROM typed_cells)
    GROUP BY ALL
)
SELECT
    table_name,
    raw.row_count AS rows_raw,
    clean.row_count AS rows_clean,
    [name FOR name IN clean.names IF NOT list_contains(raw.names, name)] AS columns_added,
    [name FOR name IN raw.names IF NOT list_contains(clean.names, name)] AS columns_removed,
    raw.amount AS amount_raw,
    clean.amount AS amount_clean
FROM sides AS raw
JOIN sides AS clean USING (table_name)
WHERE raw.side = 'raw' AND clean.side = 'clean' AND NOT EXISTS (FROM unparsable_times)
