-- Both feeds under one schema, with missing markers as null.
-- uses: missing_markers
WITH stacked AS (
    SELECT [invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country] AS fields,
           'data_csv' AS source_dataset
    FROM daily_feed
    UNION ALL
    SELECT [invoice, stockcode, description, quantity, invoicedate, price, customer_id, country],
           'online_retail_ii'
    FROM history_feed
), blanked AS (
    SELECT [CASE WHEN NOT list_contains(markers, field) THEN field END FOR field IN fields] AS f, source_dataset
    FROM (SELECT *, (FROM missing_markers) AS markers FROM stacked)
)
SELECT f[1] AS invoice_no, f[2] AS product_code, f[3] AS description, f[4] AS quantity,
       f[5] AS invoice_date, f[6] AS unit_price, f[7] AS customer_id, f[8] AS country, source_dataset
FROM blanked
