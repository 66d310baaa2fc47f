-- A summary made afresh from the loaded sales table.
-- uses: load_sales_batch
SELECT date_trunc('month', invoice_date_utc)::DATE AS month, product_code, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
       coalesce(sum(net_revenue), 0)::DECIMAL(24, 2) AS net_revenue
FROM load_sales_batch
GROUP BY 1, 2
