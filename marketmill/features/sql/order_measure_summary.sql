SELECT
    measure,
    count(value) AS value_count,
    count(*) FILTER (value < 0) AS negative_count,
    avg(value) AS mean,
    stddev_samp(value) AS std_dev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT COLUMNS('_days$|^total_(item_value|payment)$|^item_count$')::DOUBLE FROM order_details)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
GROUP BY measure
