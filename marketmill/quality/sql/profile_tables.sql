SELECT
    table_name, column_name, row_count, copies AS duplicate_rows,
    count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    avg(value) AS mean,
    stddev_samp(value) AS std_dev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value,
    first(text ORDER BY times DESC, text) FILTER (kind = 'VARCHAR') AS top_value,
    nullif(max(times) FILTER (kind = 'VARCHAR'), 0) AS top_count
FROM (
    SELECT
        *,
        CASE WHEN kind != 'VARCHAR' THEN text::DOUBLE END AS value,
        count(text) OVER (PARTITION BY table_name, column_name, text) AS times
    FROM raw_cells
)
JOIN raw_copies USING (table_name)
GROUP BY table_name, column_name, row_count, copies
