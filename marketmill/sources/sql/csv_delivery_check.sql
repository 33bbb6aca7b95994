WITH files AS (
    SELECT
        delivery_id,
        file_name[:-5] AS dataset,
        sha256(content) AS sha256,
        -- Each closed quoted field shrinks to one letter, so the commas and line breaks that remain are separators.
        regexp_replace(ltrim(try(decode(content)), chr(65279)), '(^|[,\n])"(?:[^"]|"")*"', '\1q', 'g') AS outline,
        [len(split(line, ',')) FOR line IN regexp_split_to_array(outline, '\r?\n') IF line != ''] AS widths
    FROM csv_files
    WHERE ends_with(file_name, '.csv')
),
expected AS (
    SELECT DISTINCT delivery_id, unnest([
        'customers', 'geolocation', 'items', 'orders', 'payments', 'products', 'reviews', 'sellers', 'translation'
    ]) AS dataset
    FROM csv_files
)
SELECT
    delivery_id,
    dataset,
    CASE
        WHEN sha256 IS NULL THEN 'missing'
        WHEN list_max(widths) = widths[1] AND NOT regexp_matches(outline, '(^|[,\n])q?"') THEN 'ok'
        ELSE 'unreadable'
    END AS status,
    CASE WHEN status = 'ok' THEN len(widths) - 1 END AS record_count,
    sha256,
    bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS delivery_ok
FROM expected
FULL JOIN files USING (delivery_id, dataset)
