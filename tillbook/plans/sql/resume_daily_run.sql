-- Both fact tables after an unbroken daily run of 2024-01-15 on the two feed tables.
-- uses: stored_facts, curated_batches
WITH batch AS (FROM curated_batches WHERE process_date = DATE '2024-01-15')
SELECT * EXCLUDE (stored_id)
FROM stored_facts ANTI JOIN batch USING (fact, invoice_no, product_code, invoice_date_utc, source_dataset)
WHERE process_date <> DATE '2024-01-15' OR fact NOT IN (SELECT fact FROM batch)
UNION ALL
FROM batch
