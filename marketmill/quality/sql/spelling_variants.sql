SELECT
    table_name, column_name, folded AS folded_value,
    count(text) AS spelling_count,
    sum(n)::BIGINT AS row_count,
    first(text ORDER BY n DESC, text) AS usual_spelling,
    max(n) AS usual_rows
FROM counted_spellings
WHERE table_name != 'resent_orders'
GROUP BY ALL
HAVING spelling_count > 1
