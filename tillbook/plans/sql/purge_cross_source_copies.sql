-- The rows that repeat a business key, with the row kept in their place.
-- uses: stored_facts
SELECT fact, stored_id AS removed_id,
       first_value(stored_id) OVER (
           PARTITION BY fact, invoice_no, product_code, invoice_date_utc
           ORDER BY source_dataset <> 'online_retail_ii', stored_id
       ) AS kept_id,
       source_dataset, amount
FROM stored_facts
QUALIFY removed_id <> kept_id
