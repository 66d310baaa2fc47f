-- The different sale lines that one feed has under one business key, apart from the one that would be kept.
-- uses: clean_feed_lines, winners_by_priority
WITH lost AS (
    SELECT source_dataset, invoice_no, product_code, invoice_date_utc, quantity, unit_price
    FROM clean_feed_lines
    WHERE invoice_no IS NOT NULL AND product_code <> '' AND invoice_date_utc IS NOT NULL
      AND quantity > 0 AND unit_price > 0
    EXCEPT
    SELECT source_dataset, invoice_no, product_code, invoice_date_utc, quantity, unit_price
    FROM winners_by_priority
    WHERE priority = source_dataset
)
SELECT source_dataset, date_trunc('month', invoice_date_utc)::DATE AS month,
       count(DISTINCT (invoice_no, product_code, invoice_date_utc)) AS merged_keys, count(*) AS lost_lines,
       sum(quantity)::DECIMAL(38, 6) AS lost_units,
       sum(round(quantity::DECIMAL(19, 6) * unit_price, 2))::DECIMAL(38, 2) AS lost_revenue
FROM lost
GROUP BY 1, 2
