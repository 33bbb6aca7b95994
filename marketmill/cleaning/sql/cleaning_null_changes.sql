SELECT table_name, column_name, nulls_raw, nulls_clean, nulls_clean - nulls_raw AS null_change
FROM (SELECT table_name, column_name, count(*) - count(text) AS nulls_raw FROM raw_cells GROUP BY ALL)
JOIN (SELECT table_name, column_name, count(*) - count(text) AS nulls_clean FROM typed_cells GROUP BY ALL)
    USING (table_name, column_name)
