-- Totals of an empty warehouse after two runs with different priority sources.
-- uses: curated_batches
WITH latest AS (
    FROM curated_batches
    QUALIFY process_date = max(process_date) OVER (
        PARTITION BY fact, invoice_no, product_code, invoice_date_utc, source_dataset
    )
)
SELECT fact, process_date, source_dataset, count(*) AS row_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(24, 2) AS amount, sum(net_revenue)::DECIMAL(24, 2) AS net_revenue
FROM latest
GROUP BY fact, process_date, source_dataset
