-- Counts and sums per product and UTC day.
-- uses: stored_facts
SELECT product_code, invoice_date_utc::DATE AS day,
       count(*) FILTER (fact = 'sale') AS sale_count, count(*) FILTER (fact = 'return') AS return_count,
       coalesce(sum(amount) FILTER (fact = 'sale'), 0)::DECIMAL(24, 2) AS gross,
       coalesce(sum(amount) FILTER (fact = 'return'), 0)::DECIMAL(24, 2) AS returned,
       coalesce(sum(net_revenue), 0) AS net
FROM stored_facts
GROUP BY 1, 2
