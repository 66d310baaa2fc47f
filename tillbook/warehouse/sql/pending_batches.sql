-- The rows that each run stores: the last storable one per fact, run and storage key.
-- uses: checked_pending_rows
SELECT fact, invoice_no, product_code, invoice_date_utc, source_dataset, quantity::INT AS quantity,
       unit_price::DECIMAL(12, 2) AS unit_price, amount::DECIMAL(14, 2) AS amount,
       net_revenue::DECIMAL(14, 2) AS net_revenue, country, customer_id, process_date
FROM checked_pending_rows
WHERE broken_rule IS NULL
QUALIFY row_id = max(row_id) OVER (
    PARTITION BY fact, process_date, invoice_no, product_code, invoice_date_utc, source_dataset
)
