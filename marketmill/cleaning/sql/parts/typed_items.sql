-- The cleaned items.
SELECT * REPLACE (
    try_cast(regexp_extract(shipping_limit_date, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
        AS shipping_limit_date
)
FROM raw_items
