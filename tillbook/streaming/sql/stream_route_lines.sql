-- Every daily line with its route.
-- uses: clean_feed_lines
WITH judged AS (
    SELECT CASE WHEN quantity IS NULL THEN 'invalid quantity'
                WHEN quantity <= 0 THEN NULL
                WHEN unit_price <= 0 THEN 'unit_price <= 0 en venta'
                WHEN invoice_date_utc IS NULL THEN 'fecha invalida o no convertible a UTC'
                WHEN coalesce(product_code, '') = '' THEN 'product_code vacio' END AS reason,
           invoice_no, product_code, quantity, unit_price, invoice_date_utc, customer_id, country
    FROM clean_feed_lines
    WHERE source_dataset = 'data_csv'
)
SELECT CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN quantity > 0 THEN 'sale' ELSE 'return' END AS route, *
FROM judged
