-- What each month of the compacted copy holds, without its number of files.
SELECT date_trunc('month', invoice_date_utc)::DATE AS month, count(*) AS row_count,
       sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue, min(invoice_date_utc) AS first_time,
       max(invoice_date_utc) AS last_time, min(product_code) AS first_code, max(product_code) AS last_code
FROM dw_sales
GROUP BY 1
