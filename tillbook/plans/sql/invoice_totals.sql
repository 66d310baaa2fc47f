-- Each invoice's totals beside its most valuable line.
SELECT invoice_no, invoice_date_utc, source_dataset, count(*) OVER invoice AS line_count,
       (sum(quantity) OVER invoice)::BIGINT AS units,
       (sum(s.gross_revenue) OVER invoice)::DECIMAL(24, 2) AS gross_revenue,
       product_code AS top_product, customer_id, country
FROM dw_sales AS s
WINDOW invoice AS (PARTITION BY invoice_no, invoice_date_utc, source_dataset)
QUALIFY row_number() OVER (invoice ORDER BY s.gross_revenue DESC, product_code, sale_id) = 1
