-- The different codes on each invoice.
SELECT DISTINCT dense_rank() OVER (ORDER BY invoice_no, invoice_date_utc, source_dataset) AS invoice, product_code
FROM dw_sales
