-- The traded codes that the catalog lacks.
-- uses: stored_facts
SELECT product_code, count(*) FILTER (fact = 'sale') AS sale_count, count(*) FILTER (fact = 'return') AS return_count,
       coalesce(sum(amount) FILTER (fact = 'sale'), 0)::DECIMAL(24, 2) AS gross_revenue,
       coalesce(sum(amount) FILTER (fact = 'return'), 0)::DECIMAL(24, 2) AS return_value,
       min(invoice_date_utc) AS first_seen, max(invoice_date_utc) AS last_seen
FROM stored_facts ANTI JOIN dw_products USING (product_code)
GROUP BY product_code
