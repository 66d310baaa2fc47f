-- All waiting rows, dated and rounded as they would be stored, with the storage rule that each breaks.
WITH rounded AS (
    SELECT 'sale' AS fact, row_id, invoice_no, product_code, invoice_date_utc, source_dataset,
           round(quantity) AS quantity, round(unit_price, 2) AS unit_price, round(gross_revenue, 2) AS amount,
           round(net_revenue, 2) AS net_revenue, country, customer_id, run_date AS process_date
    FROM pending_sales
    UNION ALL
    SELECT 'return', row_id, invoice_no, product_code, coalesce(invoice_date_utc, run_date), source_dataset,
           round(quantity_returned), round(unit_price, 2),
           round(quantity_returned::DECIMAL(19, 6) * coalesce(unit_price, 0), 2), NULL, country, customer_id, run_date
    FROM pending_returns
)
SELECT *,
       CASE WHEN invoice_no IS NULL OR product_code IS NULL OR quantity IS NULL
                 OR fact = 'sale' AND (unit_price IS NULL OR amount IS NULL OR invoice_date_utc IS NULL) THEN 'missing'
            WHEN greatest(length(invoice_no), length(product_code), length(customer_id), length(source_dataset)) > 50
                 OR length(country) > 100 THEN 'too_long'
            WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 OR abs(unit_price) >= 10000000000
                 OR greatest(abs(amount), abs(net_revenue)) >= 1000000000000 THEN 'out_of_range'
            WHEN quantity <= 0 OR fact = 'sale' AND unit_price <= 0 THEN 'not_positive'
       END AS broken_rule
FROM rounded
