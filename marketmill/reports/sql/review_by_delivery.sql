SELECT
    CASE is_late WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END AS delivery_outcome,
    count(*) AS order_count,
    count(review_score) AS reviewed_orders,
    avg(review_score) AS average_review_score,
    count(*) FILTER (has_comment) AS commented_reviews,
    count(*) FILTER (has_review) AS known_comment_indicators
FROM order_details
GROUP BY ALL
