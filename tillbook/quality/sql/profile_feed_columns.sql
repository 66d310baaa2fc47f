-- A profile of every column of each feed.
-- uses: unify_feeds, white_space
WITH cells AS (
    SELECT *, (FROM white_space) AS blanks, count(value) OVER (PARTITION BY source_dataset, column_name, value) AS times
    FROM unify_feeds UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        invoice_no, product_code, description, quantity, invoice_date, unit_price, customer_id, country
    ))
)
SELECT source_dataset, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, blanks) <> value) AS padded_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, first(value ORDER BY times DESC, value) AS top_value,
       max(times) AS top_count
FROM cells
GROUP BY source_dataset, column_name
