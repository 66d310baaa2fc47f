-- Both stored fact tables under common column names.
SELECT 'sale' AS fact, sale_id AS stored_id, invoice_no, product_code, invoice_date_utc, source_dataset, quantity,
       unit_price, gross_revenue AS amount, net_revenue, country, customer_id, process_date
FROM dw_sales
UNION ALL
SELECT 'return', return_id, invoice_no, product_code, invoice_date_utc, source_dataset, quantity_returned,
       unit_price, return_value, NULL, country, customer_id, process_date
FROM dw_returns
