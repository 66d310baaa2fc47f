-- The winning line of each business key, once for each choice of priority source.
-- uses: clean_feed_lines
SELECT *
FROM (SELECT *, unnest(['online_retail_ii', 'data_csv']) AS priority FROM clean_feed_lines)
QUALIFY row_number() OVER (
    PARTITION BY priority, invoice_no, product_code, invoice_date_utc
    ORDER BY source_dataset <> priority, quantity, unit_price, customer_id, country, description, invoice_date
) = 1
