SELECT
    row_number() OVER (ORDER BY total_payment DESC NULLS LAST, order_id)::INTEGER AS position,
    order_id,
    total_payment,
    avg(total_payment) OVER () AS mean_payment
FROM order_details
QUALIFY position <= 100 AND total_payment * count(total_payment) OVER () > sum(total_payment) OVER ()
