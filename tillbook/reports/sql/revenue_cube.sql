-- Lines, invoices and revenue for every subset of month, country and category.
SELECT grouping(month, country, category)::INT AS total_mask, month, country, category, count(*) AS line_count,
       count(DISTINCT (invoice_no, invoice_date_utc, source_dataset)) AS invoice_count,
       sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
       coalesce(sum(net_revenue), 0)::DECIMAL(24, 2) AS net_revenue
FROM (SELECT *, date_trunc('month', invoice_date_utc)::DATE AS month FROM dw_sales)
LEFT JOIN dw_products USING (product_code)
GROUP BY CUBE (month, country, category)
HAVING count(*) > 0
