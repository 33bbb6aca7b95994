SELECT
    attribute,
    outcome,
    count(x + y) AS product_count,
    CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END AS correlation
FROM (
    SELECT
        product_photos_qty AS photos, product_name_length AS name_length,
            product_description_length AS description_length,
        units_sold::DOUBLE AS units_sold, average_review_score
    FROM product_details
)
UNPIVOT INCLUDE NULLS (x FOR attribute IN (photos, name_length, description_length))
UNPIVOT INCLUDE NULLS (y FOR outcome IN (units_sold, average_review_score))
GROUP BY ALL
