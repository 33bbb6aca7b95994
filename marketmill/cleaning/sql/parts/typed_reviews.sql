-- The latest review of each order.
SELECT *
FROM every_review
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id DESC) = 1
