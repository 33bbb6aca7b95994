SELECT
    'order' AS kind, order_id AS repeated_id, count(*) AS row_count, count(DISTINCT review_id) AS partner_count,
    count(DISTINCT review_score) AS score_count, score_count > 1 AS scores_disagree
FROM raw_reviews
GROUP BY order_id
HAVING row_count > 1
UNION ALL
SELECT
    'review' AS kind, review_id AS repeated_id, count(*) AS row_count, count(DISTINCT order_id) AS partner_count,
    count(DISTINCT review_score) AS score_count, score_count > 1 AS scores_disagree
FROM raw_reviews
GROUP BY review_id
HAVING row_count > 1
