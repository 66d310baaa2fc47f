-- The sales table, without ids, after reloading the daily source for 2024-01-15.
-- uses: pending_batches
WITH batch AS (
    SELECT * EXCLUDE (fact, amount), amount AS gross_revenue
    FROM pending_batches
    WHERE fact = 'sale' AND process_date = DATE '2024-01-15' AND source_dataset = 'data_csv'
)
SELECT * EXCLUDE (sale_id)
FROM dw_sales
ANTI JOIN batch AS overwriting USING (invoice_no, product_code, invoice_date_utc, source_dataset)
ANTI JOIN batch AS replacing USING (process_date, source_dataset)
UNION ALL BY NAME
FROM batch
