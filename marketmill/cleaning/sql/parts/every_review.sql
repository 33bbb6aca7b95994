-- All review rows, with typed times.
SELECT
    order_id, review_id, review_score, review_comment_title, review_comment_message,
    try_cast(regexp_extract(COLUMNS('^.*_(?:timestamp|date)$'),
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS "\0",
    coalesce(review_comment_title, review_comment_message) IS NOT NULL AS has_comment
FROM raw_reviews
