-- The route, reason and amounts of each winning line that has a quantity.
-- uses: winners_by_priority
WITH judged AS (
    SELECT *, abs(quantity)::DECIMAL(19, 6) * unit_price AS worth,
           CASE WHEN quantity <= 0 THEN NULL
                WHEN unit_price <= 0 THEN 'unit_price <= 0 en venta'
                WHEN invoice_date_utc IS NULL THEN 'fecha invalida o no convertible a UTC'
                WHEN coalesce(product_code, '') = '' THEN 'product_code vacio' END AS reason,
           CASE WHEN quantity <= 0 THEN 'return' WHEN reason IS NULL THEN 'sale' ELSE 'rejected' END AS route
    FROM winners_by_priority
    WHERE quantity IS NOT NULL
)
SELECT priority, route, invoice_no, product_code, invoice_date_utc, source_dataset, description, quantity,
       unit_price, customer_id, country,
       CASE WHEN route = 'sale' THEN worth END::DECIMAL(38, 6) AS gross_revenue,
       CASE WHEN route = 'sale'
            THEN worth - coalesce(sum(worth) FILTER (route = 'return') OVER same_day, 0)
       END::DECIMAL(38, 6) AS net_revenue,
       CASE WHEN route = 'return' THEN coalesce(worth, 0) END::DECIMAL(38, 6) AS return_value,
       reason
FROM judged
WINDOW same_day AS (PARTITION BY priority, product_code, invoice_date_utc::DATE)
