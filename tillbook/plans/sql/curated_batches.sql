-- What daily runs store: that of 2024-01-15 prefers the history feed, and that of 2024-01-16 the daily feed.
-- uses: routes_by_priority
WITH rounded AS (
    SELECT route AS fact, invoice_no, product_code, source_dataset, country, customer_id,
           CASE priority WHEN 'data_csv' THEN DATE '2024-01-16' ELSE DATE '2024-01-15' END AS process_date,
           coalesce(invoice_date_utc, process_date) AS stored_time, invoice_date_utc IS NULL AS patched,
           round(quantity_size) AS units, round(unit_price, 2) AS price, round(net_revenue, 2) AS net,
           CASE route WHEN 'sale' THEN round(gross_revenue, 2)
                      ELSE round(quantity_size * coalesce(unit_price, 0), 2) END AS worth
    FROM (SELECT *, abs(quantity)::DECIMAL(19, 6) AS quantity_size FROM routes_by_priority)
    WHERE route <> 'rejected'
)
SELECT fact, invoice_no, product_code, stored_time AS invoice_date_utc, source_dataset, units::INT AS quantity,
       price::DECIMAL(12, 2) AS unit_price, worth::DECIMAL(14, 2) AS amount, net::DECIMAL(14, 2) AS net_revenue,
       country, customer_id, process_date
FROM rounded
WHERE length(invoice_no) <= 50 AND length(product_code) <= 50 AND length(customer_id) <= 50
  AND greatest(length(country), 0) <= 100 AND units BETWEEN 1 AND 2147483647
  AND greatest(abs(price), 0) < 10000000000 AND greatest(abs(worth), abs(net)) < 1000000000000
  AND (fact = 'return' OR price > 0)
QUALIFY row_number() OVER (
    PARTITION BY fact, process_date, invoice_no, product_code, stored_time, source_dataset ORDER BY patched
) = 1
