-- Both fact tables after all waiting runs: each key's last run wins, and every loaded date is replaced.
-- uses: stored_facts, pending_batches
SELECT * EXCLUDE (stored_id)
FROM stored_facts
ANTI JOIN pending_batches AS overwriting USING (fact, invoice_no, product_code, invoice_date_utc, source_dataset)
ANTI JOIN pending_batches AS replacing USING (fact, process_date)
UNION ALL
FROM pending_batches
QUALIFY process_date = max(process_date) OVER (
    PARTITION BY fact, invoice_no, product_code, invoice_date_utc, source_dataset
)
