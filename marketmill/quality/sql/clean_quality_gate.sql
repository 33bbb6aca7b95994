SELECT
    table_name, check_name, column_name, finding_count,
    (round_even(finding_count * 10000 / row_count, 0) / 100)::DECIMAL(5, 2) AS percent,
    severity
FROM clean_gate_counts
WHERE finding_count > 0
