-- The sales table, without ids, after the latest waiting row of every key was merged in.
-- uses: pending_batches
WITH batch AS (
    SELECT * EXCLUDE (fact, amount), amount AS gross_revenue
    FROM pending_batches
    WHERE fact = 'sale'
    QUALIFY process_date = max(process_date) OVER (PARTITION BY invoice_no, product_code, invoice_date_utc, source_dataset)
)
SELECT * EXCLUDE (sale_id)
FROM dw_sales ANTI JOIN batch USING (invoice_no, product_code, invoice_date_utc, source_dataset)
UNION ALL BY NAME
FROM batch
