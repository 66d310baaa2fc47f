-- The differences between the sales table before and after the load.
-- uses: load_sales_batch
SELECT invoice_no, product_code, invoice_date_utc, source_dataset,
       CASE WHEN o.process_date IS NULL THEN 'insert'
            WHEN n.process_date IS NULL THEN 'delete'
            WHEN (o.quantity, o.unit_price, o.gross_revenue, o.net_revenue, o.country, o.customer_id) IS DISTINCT FROM
                 (n.quantity, n.unit_price, n.gross_revenue, n.net_revenue, n.country, n.customer_id) THEN 'update'
            WHEN o.process_date <> n.process_date THEN 'move' END AS change,
       o.gross_revenue AS old_gross, n.gross_revenue AS new_gross,
       o.process_date AS old_process_date, n.process_date AS new_process_date
FROM dw_sales AS o FULL JOIN load_sales_batch AS n USING (invoice_no, product_code, invoice_date_utc, source_dataset)
WHERE change IS NOT NULL
