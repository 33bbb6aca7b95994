-- One row per value, as text. NaN is null.
SELECT table_name, column_name, cell.kind,
    CASE WHEN cell.kind != 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS text
FROM (
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_orders)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_customers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_items' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_items)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_payments)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_reviews)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_products)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_sellers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_geolocation)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_translation' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM raw_translation)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
