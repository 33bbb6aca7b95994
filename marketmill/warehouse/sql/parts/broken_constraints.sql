-- Has rows if, and only if, the relational tables would refuse the export.
SELECT table_name FROM clean_gate_counts WHERE severity = 'error' AND check_name != 'zip_format' AND finding_count > 0
UNION ALL SELECT table_name FROM unparsable_times
UNION ALL SELECT table_name FROM typed_cells WHERE column_name LIKE '%zip_code_prefix' AND text NOT SIMILAR TO '\d{5}'
UNION ALL SELECT 'raw_items' FROM raw_items WHERE order_item_id < 1
UNION ALL SELECT 'raw_payments' FROM raw_payments WHERE payment_sequential < 1
