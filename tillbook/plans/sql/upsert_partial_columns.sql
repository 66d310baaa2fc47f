-- The returns table, without ids, after corrections that carry no return value.
-- uses: pending_batches
WITH batch AS (
    SELECT * EXCLUDE (fact, quantity, amount, net_revenue), quantity AS quantity_returned
    FROM pending_batches
    WHERE fact = 'return' AND process_date = DATE '2024-01-15'
)
SELECT * EXCLUDE (return_id)
FROM dw_returns ANTI JOIN batch USING (invoice_no, product_code, invoice_date_utc, source_dataset)
UNION ALL BY NAME
SELECT batch.*, dw_returns.return_value
FROM batch LEFT JOIN dw_returns USING (invoice_no, product_code, invoice_date_utc, source_dataset)
