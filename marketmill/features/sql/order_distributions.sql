SELECT measure, measure_value::BIGINT AS measure_value, count(*) AS frequency
FROM (
    SELECT 'review_score', review_score FROM order_details WHERE review_score IS NOT NULL
    UNION ALL SELECT 'items_per_order', item_count FROM order_details
    UNION ALL SELECT 'orders_per_person', order_count FROM person_details
) AS measures(measure, measure_value)
GROUP BY ALL
