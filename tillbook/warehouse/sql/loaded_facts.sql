-- Both fact tables, without ids, after loading the waiting rows of 2024-01-15.
-- uses: stored_facts, pending_batches
WITH batch AS (FROM pending_batches WHERE process_date = DATE '2024-01-15')
SELECT * EXCLUDE (stored_id)
FROM stored_facts ANTI JOIN batch USING (fact, invoice_no, product_code, invoice_date_utc, source_dataset)
WHERE process_date <> DATE '2024-01-15' OR fact NOT IN (SELECT fact FROM batch)
UNION ALL
FROM batch
