SELECT
    table_name, 'duplicates' AS check_name, column_name, finding_count::BIGINT AS finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    'warning' AS severity
FROM (
    SELECT table_name, 'all', copies, row_count FROM raw_copies
) AS counts(table_name, column_name, finding_count, row_count)
WHERE finding_count > 0
