SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
    full_date,
    year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month,
    day(full_date)::INTEGER AS day,
    week(full_date)::INTEGER AS iso_week,
    isodow(full_date)::INTEGER AS iso_weekday
FROM (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT COLUMNS('^order_.*_(timestamp|at|date)$') FROM typed_orders) UNPIVOT (moment FOR step IN (COLUMNS(*)))
)
